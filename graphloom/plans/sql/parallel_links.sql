-- Link pairs occurring at least twice.
SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst, count(*) AS copies
FROM link_lines WHERE strpos(line, chr(9)) > 0 GROUP BY 1, 2 HAVING count(*) >= 2
