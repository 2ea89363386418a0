-- Largest out-degree of the edge file.
SELECT max(c) AS max_out_degree FROM (
  SELECT count(*) AS c FROM link_lines WHERE strpos(line, chr(9)) > 0
  GROUP BY split_part(line, chr(9), 1))
