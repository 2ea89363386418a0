-- Every track with the labels of both ends.
WITH v AS (SELECT DISTINCT station_id AS id, label FROM stations)
SELECT t.src, t.dst, t.weight, s.label AS src_label, d.label AS dst_label
FROM tracks t LEFT JOIN v s ON s.id = t.src LEFT JOIN v d ON d.id = t.dst
