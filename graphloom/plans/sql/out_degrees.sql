-- Edge rows per source id of the edge file.
SELECT split_part(line, chr(9), 1) AS id, count(*) AS out_degree
FROM link_lines WHERE strpos(line, chr(9)) > 0 GROUP BY 1
