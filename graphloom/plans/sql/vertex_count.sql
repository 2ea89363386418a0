-- Well-formed vertex lines.
SELECT count(*) AS vertex_count FROM article_lines WHERE strpos(line, chr(9)) > 0
