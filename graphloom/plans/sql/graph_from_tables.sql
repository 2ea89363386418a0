-- Every track row with ids and weight as bigint.
SELECT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst, CAST(weight AS BIGINT) AS weight FROM tracks
