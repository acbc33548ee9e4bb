-- Rows whose non-null reference matches no parent id.
SELECT DISTINCT 'schedules' AS table_name, 'venue_id' AS column_name, id AS row_key, venue_id AS missing_value
FROM schedules WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT id FROM venues WHERE id IS NOT NULL)
UNION
SELECT 'schedule_artists', 'schedule_id', concat_ws('|', schedule_id, artist_id), schedule_id
FROM schedule_artists WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT id FROM schedules WHERE id IS NOT NULL)
UNION
SELECT 'schedule_artists', 'artist_id', concat_ws('|', schedule_id, artist_id), artist_id
FROM schedule_artists WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL)
UNION
SELECT 'artist_translations', 'artist_id', id, artist_id
FROM artist_translations WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists WHERE id IS NOT NULL)
UNION
SELECT 'venue_translations', 'venue_id', id, venue_id
FROM venue_translations WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT id FROM venues WHERE id IS NOT NULL)
UNION
SELECT 'schedule_translations', 'schedule_id', id, schedule_id
FROM schedule_translations WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT id FROM schedules WHERE id IS NOT NULL)
UNION
SELECT 'user_schedules', 'user_id', concat_ws('|', user_id, schedule_id), user_id
FROM user_schedules WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION
SELECT 'user_schedules', 'schedule_id', concat_ws('|', user_id, schedule_id), schedule_id
FROM user_schedules WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT id FROM schedules WHERE id IS NOT NULL)
UNION
SELECT 'user_sessions', 'user_id', id, user_id
FROM user_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
