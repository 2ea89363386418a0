-- Tracks with a non-null end that is not a station.
WITH t AS (
  SELECT src, dst, weight,
         src IS NOT NULL AND src NOT IN (SELECT station_id FROM stations) AS bs,
         dst IS NOT NULL AND dst NOT IN (SELECT station_id FROM stations) AS bd
  FROM tracks)
SELECT src, dst, weight, CASE WHEN bs AND bd THEN 'both' WHEN bs THEN 'src' ELSE 'dst' END AS missing
FROM t WHERE bs OR bd
