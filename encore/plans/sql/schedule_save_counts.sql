-- Published sets ranked by saves (descending), then id.
WITH c AS (
  SELECT p.id AS schedule_id, count(us.schedule_id) AS saves
  FROM (SELECT id FROM schedules WHERE is_published) p
  LEFT JOIN user_schedules us ON us.schedule_id = p.id
  GROUP BY p.id
)
SELECT schedule_id, saves, CAST(row_number() OVER (ORDER BY saves DESC, schedule_id) AS INTEGER) AS rank
FROM c
