-- Per venue and UTC day of published sets: count, first and last start, distinct artists.
WITH s AS (
  SELECT id, venue_id, starts_at, CAST(starts_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM schedules WHERE is_published
),
d AS (SELECT venue_id, day, count(*) AS sets, min(starts_at) AS first_start, max(starts_at) AS last_start
      FROM s GROUP BY venue_id, day),
a AS (SELECT s.venue_id, s.day, count(DISTINCT sa.artist_id) AS artists
      FROM s JOIN schedule_artists sa ON sa.schedule_id = s.id GROUP BY s.venue_id, s.day)
SELECT d.venue_id, d.day, d.sets, d.first_start, d.last_start, coalesce(a.artists, 0) AS artists
FROM d LEFT JOIN a ON a.venue_id = d.venue_id AND a.day = d.day
