-- Largest station value.
SELECT max(value) AS max_value FROM stations
