-- Largest out-degree of the edge file and the number of vertex lines.
SELECT (SELECT max(c) FROM (SELECT count(*) AS c FROM link_lines WHERE strpos(line, chr(9)) > 0
                            GROUP BY split_part(line, chr(9), 1))) AS max_out_degree,
       (SELECT count(*) FROM article_lines WHERE strpos(line, chr(9)) > 0) AS vertex_count
