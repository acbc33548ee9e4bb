-- Published artists ranked by distinct savers of published sets they play.
WITH a AS (SELECT DISTINCT id AS artist_id FROM artists WHERE is_published),
s AS (
  SELECT DISTINCT us.schedule_id, us.user_id FROM user_schedules us
  WHERE us.schedule_id IN (SELECT id FROM schedules WHERE is_published)
),
l AS (SELECT DISTINCT schedule_id, artist_id FROM schedule_artists),
c AS (SELECT l.artist_id, count(DISTINCT s.user_id) AS savers FROM l JOIN s USING (schedule_id) GROUP BY l.artist_id)
SELECT a.artist_id, coalesce(c.savers, 0) AS savers,
       CAST(row_number() OVER (ORDER BY coalesce(c.savers, 0) DESC, a.artist_id) AS INTEGER) AS rank
FROM a LEFT JOIN c USING (artist_id)
