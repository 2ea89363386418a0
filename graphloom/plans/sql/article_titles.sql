-- One row per article id: title of its first line, line and distinct title counts.
WITH v AS (
  SELECT line_no, split_part(line, chr(9), 1) AS id, split_part(line, chr(9), 2) AS title
  FROM article_lines WHERE strpos(line, chr(9)) > 0)
SELECT id, arg_min(title, line_no) AS title, count(*) AS lines, count(DISTINCT title) AS titles
FROM v GROUP BY id
