-- First 100 published sets by start, then id, with sorted line-ups and ko fallback text.
WITH page AS (SELECT *, CAST(row_number() OVER (ORDER BY starts_at, id) AS INTEGER) AS rank
              FROM schedules WHERE is_published QUALIFY rank <= 100),
tr AS (SELECT DISTINCT ON (schedule_id) schedule_id, title, description FROM schedule_translations
       WHERE locale = 'ko' ORDER BY schedule_id, updated_at DESC, id DESC),
lu AS (SELECT schedule_id, list_sort(list(DISTINCT artist_id)) AS ids FROM schedule_artists GROUP BY schedule_id)
SELECT p.id, p.slug, p.schedule_type, p.venue_id, p.starts_at, p.ends_at, p.is_published, p.raw_content,
       p.created_at, p.updated_at, coalesce(lu.ids, CAST([] AS VARCHAR[])) AS artist_ids,
       p.title AS title_en, coalesce(tr.title, p.title) AS title_ko,
       p.description AS description_en, coalesce(tr.description, p.description) AS description_ko, p.rank
FROM page p LEFT JOIN tr ON tr.schedule_id = p.id LEFT JOIN lu ON lu.schedule_id = p.id
