-- Counts of the station graph's data problems.
WITH ids AS (SELECT DISTINCT station_id AS id FROM stations)
SELECT 'repeated_station_rows' AS problem,
       (SELECT count(*) - count(DISTINCT station_id) FROM stations) AS row_count
UNION ALL SELECT 'null_endpoint', (SELECT count(*) FROM tracks WHERE src IS NULL OR dst IS NULL)
UNION ALL SELECT 'null_weight', (SELECT count(*) FROM tracks WHERE weight IS NULL)
UNION ALL SELECT 'negative_weight', (SELECT count(*) FROM tracks WHERE weight < 0)
UNION ALL SELECT 'zero_weight', (SELECT count(*) FROM tracks WHERE weight = 0)
UNION ALL SELECT 'missing_endpoint', (SELECT count(*) FROM tracks
  WHERE (src IS NOT NULL AND src NOT IN (SELECT id FROM ids))
     OR (dst IS NOT NULL AND dst NOT IN (SELECT id FROM ids)))
UNION ALL SELECT 'self_loop', (SELECT count(*) FROM tracks WHERE src = dst)
UNION ALL SELECT 'repeated_tracks', (SELECT count(*) FROM tracks)
  - (SELECT count(*) FROM (SELECT DISTINCT src, dst, weight FROM tracks))
