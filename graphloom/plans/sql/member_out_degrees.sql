-- Links per non-null source.
SELECT src AS id, count(*) AS out_degree FROM member_links WHERE src IS NOT NULL GROUP BY src
