-- Each artist's first 100 published sets by start, then id.
WITH p AS (
  SELECT l.artist_id, s.id AS schedule_id, s.starts_at
  FROM (SELECT DISTINCT artist_id, schedule_id FROM schedule_artists) l
  JOIN schedules s ON s.id = l.schedule_id WHERE s.is_published
)
SELECT artist_id, schedule_id, starts_at, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY starts_at, schedule_id) AS rank FROM p)
WHERE rank <= 100
