-- Edge rows per destination id of the edge file.
SELECT split_part(line, chr(9), 2) AS id, count(*) AS in_degree
FROM link_lines WHERE strpos(line, chr(9)) > 0 GROUP BY 1
