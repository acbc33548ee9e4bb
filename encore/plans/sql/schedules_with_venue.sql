-- Every set with its venue's name, slug and publication (nulls when the venue is missing).
SELECT s.id AS schedule_id, s.venue_id, v.id IS NOT NULL AS venue_found,
       v.name AS venue_name, v.slug AS venue_slug, v.is_published AS venue_is_published
FROM schedules s
LEFT JOIN (SELECT DISTINCT ON (id) id, name, slug, is_published FROM venues ORDER BY id) v ON v.id = s.venue_id
