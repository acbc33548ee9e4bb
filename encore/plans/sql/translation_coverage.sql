-- Translation coverage of published parents per entity, locale (ko, ja) and text field.
WITH loc(locale) AS (VALUES ('ko'), ('ja')),
p AS (
  SELECT 'artists' AS entity, id FROM (SELECT DISTINCT id FROM artists WHERE is_published)
  UNION ALL SELECT 'venues', id FROM (SELECT DISTINCT id FROM venues WHERE is_published)
  UNION ALL SELECT 'schedules', id FROM (SELECT DISTINCT id FROM schedules WHERE is_published)
),
t AS (
  SELECT 'artists' AS entity, artist_id AS pid, locale, name AS f1, bio AS f2, updated_at, id FROM artist_translations
  UNION ALL SELECT 'venues', venue_id, locale, name, description, updated_at, id FROM venue_translations
  UNION ALL SELECT 'schedules', schedule_id, locale, title, description, updated_at, id FROM schedule_translations
),
best AS (SELECT DISTINCT ON (entity, pid, locale) * FROM t WHERE locale IN ('ko', 'ja')
         ORDER BY entity, pid, locale, updated_at DESC, id DESC),
g AS (
  SELECT p.entity, loc.locale, b.pid IS NOT NULL AS has_row, b.f1, b.f2
  FROM p CROSS JOIN loc
  LEFT JOIN best b ON b.entity = p.entity AND b.pid = p.id AND b.locale = loc.locale
),
f AS (
  SELECT entity, locale, CASE WHEN entity = 'schedules' THEN 'title' ELSE 'name' END AS field, has_row, f1 AS v FROM g
  UNION ALL
  SELECT entity, locale, CASE WHEN entity = 'artists' THEN 'bio' ELSE 'description' END, has_row, f2 FROM g
)
SELECT entity, locale, field, count(*) AS parents,
  count(*) FILTER (WHERE has_row AND regexp_replace(v, '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '') AS translated,
  count(*) FILTER (WHERE has_row AND v IS NOT NULL AND regexp_replace(v, '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') AS blank,
  count(*) FILTER (WHERE has_row AND v IS NULL) AS null_field,
  count(*) FILTER (WHERE NOT has_row) AS missing
FROM f GROUP BY entity, locale, field
