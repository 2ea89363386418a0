-- Lines of either file that hold no tab.
SELECT 'article_lines' AS file, line_no, line FROM article_lines WHERE strpos(line, chr(9)) = 0
UNION ALL
SELECT 'link_lines' AS file, line_no, line FROM link_lines WHERE strpos(line, chr(9)) = 0
