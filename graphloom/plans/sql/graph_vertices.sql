-- Member rows as stored.
SELECT member_id AS id, name, age FROM members
