-- Feed items, newest first, with Korean text where the item has it.
WITH localised AS (
    SELECT *, list_sort(list_filter(coalesce(translations, []), lambda t: t.locale = 'ko'), 'DESC')[1] AS ko FROM feed_items
)
SELECT id, published_at, type, link, video_url, visibility, is_sticky, raw_content, created_at, updated_at,
       CASE WHEN image_url IS NULL OR image_url = '' THEN NULL
            WHEN starts_with(image_url, 'http://') OR starts_with(image_url, 'https://') THEN image_url
            ELSE 'https://media.example.com/' || regexp_replace(image_url, '^/', '') END AS image_url,
       CASE WHEN image_url IS NULL OR image_url = '' THEN NULL
            WHEN starts_with(image_url, 'http://') OR starts_with(image_url, 'https://') THEN image_url
            ELSE 'https://media.example.com/' || regexp_replace(image_url, '^/', '') END AS featured_image_url,
       title AS title_en, coalesce(ko.title, title) AS title_ko, body AS body_en, coalesce(ko.body, body) AS body_ko,
       link_label AS link_label_en, coalesce(ko.link_label, link_label) AS link_label_ko,
       row_number() OVER (ORDER BY published_at DESC, id) AS position
FROM localised
