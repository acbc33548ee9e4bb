-- Between any two neighbouring starts or ends at a venue: the sets that are on and their savers.
WITH sets AS (
    SELECT id, venue_id, starts_at, ends_at FROM schedules
    WHERE is_published AND schedule_type <> 'operating_hours' AND ends_at > starts_at
),
cuts AS (SELECT venue_id, starts_at AS t FROM sets UNION SELECT venue_id, ends_at FROM sets),
stretches AS (SELECT venue_id, t AS from_ts, lead(t) OVER (PARTITION BY venue_id ORDER BY t) AS to_ts FROM cuts)
SELECT s.venue_id, from_ts, to_ts, count(DISTINCT x.id) AS sets, count(DISTINCT user_id) AS savers
FROM stretches s JOIN sets x ON x.venue_id = s.venue_id AND x.starts_at <= from_ts AND from_ts < x.ends_at
LEFT JOIN user_schedules u ON u.schedule_id = x.id
GROUP BY ALL
