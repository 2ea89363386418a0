-- Links between members with both members' attributes.
WITH v AS (SELECT DISTINCT member_id AS id, name, age FROM members)
SELECT {'id': s.id, 'name': s.name, 'age': s.age} AS src,
       {'src': l.src, 'dst': l.dst, 'relationship': l.relationship} AS edge,
       {'id': d.id, 'name': d.name, 'age': d.age} AS dst
FROM member_links l JOIN v s ON s.id = l.src JOIN v d ON d.id = l.dst
