-- Overlapping sets that share a venue, an artist or a saver.
WITH sets AS (
    SELECT id, venue_id, starts_at, ends_at FROM schedules
    WHERE is_published AND schedule_type <> 'operating_hours' AND ends_at > starts_at
),
owned AS (
    SELECT 'venue' AS kind, venue_id AS owner_id, id FROM sets WHERE venue_id IS NOT NULL
    UNION SELECT 'artist', artist_id, schedule_id FROM schedule_artists
    UNION SELECT 'user', user_id, schedule_id FROM user_schedules
)
SELECT a.kind, a.owner_id, x.id AS first_id, y.id AS second_id,
       greatest(x.starts_at, y.starts_at) AS overlap_start, least(x.ends_at, y.ends_at) AS overlap_end
FROM owned a JOIN owned b ON a.kind = b.kind AND a.owner_id = b.owner_id
JOIN sets x ON x.id = a.id JOIN sets y ON y.id = b.id
WHERE (x.starts_at, x.id) < (y.starts_at, y.id) AND x.starts_at < y.ends_at AND y.starts_at < x.ends_at
