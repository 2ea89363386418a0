-- Link rows as stored.
SELECT src, dst, relationship FROM member_links
