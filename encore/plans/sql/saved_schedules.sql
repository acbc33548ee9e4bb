-- Every user's saves of published sets, newest first, then set id.
SELECT user_id, schedule_id, created_at,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, schedule_id) AS INTEGER) AS rank
FROM user_schedules WHERE schedule_id IN (SELECT id FROM schedules WHERE is_published)
