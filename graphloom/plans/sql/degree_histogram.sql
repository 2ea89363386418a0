-- Articles per out-degree over the links between articles.
WITH v AS (SELECT DISTINCT split_part(line, chr(9), 1) AS id FROM article_lines WHERE strpos(line, chr(9)) > 0),
e AS (SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst FROM link_lines
      WHERE strpos(line, chr(9)) > 0
        AND split_part(line, chr(9), 1) IN (SELECT id FROM v) AND split_part(line, chr(9), 2) IN (SELECT id FROM v)),
deg AS (SELECT v.id,
               (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
               (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree FROM v)
SELECT out_degree, count(*) AS articles FROM deg GROUP BY out_degree
