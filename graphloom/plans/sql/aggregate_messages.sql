-- One round: the largest source value above the destination's value.
WITH v AS (SELECT DISTINCT station_id AS id, value FROM stations)
SELECT t.dst AS station_id, max(s.value) AS msg
FROM tracks t JOIN v s ON s.id = t.src JOIN v d ON d.id = t.dst
WHERE s.value > d.value GROUP BY t.dst
