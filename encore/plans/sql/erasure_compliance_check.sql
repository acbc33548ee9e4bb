-- Tombstoned users that still hold saves or sessions, or whose personal fields were not cleared.
WITH e AS (SELECT * FROM app_users WHERE email LIKE '%@example.invalid')
SELECT user_id, 'saves' AS problem, count(*) AS rows FROM user_schedules WHERE user_id IN (SELECT id FROM e) GROUP BY user_id
UNION ALL
SELECT user_id, 'sessions', count(*) FROM user_sessions WHERE user_id IN (SELECT id FROM e) GROUP BY user_id
UNION ALL
SELECT id, 'fields', CAST(1 AS BIGINT) FROM e
WHERE coalesce(name <> 'Deleted User' OR email <> 'deleted+' || id || '@example.invalid' OR phone_number IS NOT NULL
      OR image IS NOT NULL OR email_verified OR phone_number_verified, true)
