-- Well-formed vertex lines: text before the first tab, then up to the next tab.
SELECT line_no, split_part(line, chr(9), 1) AS id, split_part(line, chr(9), 2) AS title
FROM article_lines WHERE strpos(line, chr(9)) > 0
