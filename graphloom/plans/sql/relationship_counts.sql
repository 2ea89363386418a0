-- Links per relationship value as stored.
SELECT relationship, count(*) AS edges FROM member_links GROUP BY relationship
