-- Most linked destination (smallest id on ties) and its count.
WITH d AS (SELECT split_part(line, chr(9), 2) AS id, count(*) AS c FROM link_lines
           WHERE strpos(line, chr(9)) > 0 GROUP BY 1)
SELECT (SELECT min(id) FROM d WHERE c = (SELECT max(c) FROM d)) AS id,
       (SELECT max(c) FROM d) AS max_in_degree
