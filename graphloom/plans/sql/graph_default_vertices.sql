-- Stations plus every missing non-null track endpoint with value 1.
SELECT DISTINCT station_id, label, value, false AS added FROM stations
UNION ALL
SELECT id AS station_id, NULL AS label, 1 AS value, true AS added FROM (
  SELECT src AS id FROM tracks WHERE src IS NOT NULL UNION SELECT dst FROM tracks WHERE dst IS NOT NULL)
WHERE id NOT IN (SELECT station_id FROM stations)
