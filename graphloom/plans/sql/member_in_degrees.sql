-- Links per non-null destination.
SELECT dst AS id, count(*) AS in_degree FROM member_links WHERE dst IS NOT NULL GROUP BY dst
