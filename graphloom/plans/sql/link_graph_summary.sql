-- One-row profile of the link graph.
WITH v AS (SELECT DISTINCT split_part(line, chr(9), 1) AS id FROM article_lines WHERE strpos(line, chr(9)) > 0),
e AS (SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst FROM link_lines
      WHERE strpos(line, chr(9)) > 0
        AND split_part(line, chr(9), 1) IN (SELECT id FROM v) AND split_part(line, chr(9), 2) IN (SELECT id FROM v)),
deg AS (SELECT v.id,
               (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
               (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree FROM v),
all_e AS (SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst FROM link_lines
          WHERE strpos(line, chr(9)) > 0)
SELECT (SELECT count(*) FROM article_lines WHERE strpos(line, chr(9)) > 0) AS vertex_rows,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM all_e) AS edge_rows,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM all_e)) AS distinct_edges,
       (SELECT count(*) FROM all_e WHERE src = dst) AS self_links,
       (SELECT count(*) FROM all_e WHERE src NOT IN (SELECT id FROM v) OR dst NOT IN (SELECT id FROM v)) AS dangling_edges,
       (SELECT count(*) FROM deg WHERE out_degree = 0) AS sinks,
       (SELECT count(*) FROM deg WHERE out_degree = 0 AND in_degree = 0) AS isolated,
       (SELECT count(*) FROM article_lines WHERE strpos(line, chr(9)) = 0)
         + (SELECT count(*) FROM link_lines WHERE strpos(line, chr(9)) = 0) AS malformed_lines
