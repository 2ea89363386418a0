-- Counts of the social graph's data problems.
WITH ids AS (SELECT DISTINCT member_id AS id FROM members)
SELECT 'repeated_member_rows' AS problem,
       (SELECT count(*) - count(DISTINCT member_id) FROM members) AS row_count
UNION ALL SELECT 'null_end', (SELECT count(*) FROM member_links WHERE src IS NULL OR dst IS NULL)
UNION ALL SELECT 'unknown_end', (SELECT count(*) FROM member_links
  WHERE (src IS NOT NULL AND src NOT IN (SELECT id FROM ids))
     OR (dst IS NOT NULL AND dst NOT IN (SELECT id FROM ids)))
UNION ALL SELECT 'self_link', (SELECT count(*) FROM member_links WHERE src = dst)
UNION ALL SELECT 'null_relationship', (SELECT count(*) FROM member_links WHERE relationship IS NULL)
UNION ALL SELECT 'irregular_relationship', (SELECT count(*) FROM member_links
  WHERE relationship IS NOT NULL AND relationship NOT IN ('friend', 'follow'))
UNION ALL SELECT 'repeated_links', (SELECT count(*) FROM member_links)
  - (SELECT count(*) FROM (SELECT DISTINCT src, dst, relationship FROM member_links))
