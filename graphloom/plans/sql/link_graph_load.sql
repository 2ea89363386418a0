-- Well-formed edge lines, every one a link.
SELECT line_no, split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst,
       'links' AS relationship
FROM link_lines WHERE strpos(line, chr(9)) > 0
