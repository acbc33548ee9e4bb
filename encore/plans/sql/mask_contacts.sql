-- Masked e-mail (two leading characters of the local part) and phone (first four, last two).
WITH u AS (SELECT id, email, phone_number, split_part(email, '@', 1) AS l, split_part(email, '@', 2) AS d FROM app_users)
SELECT id,
  CASE WHEN email IS NULL THEN NULL
       WHEN d = '' THEN '***'
       WHEN length(l) = 0 THEN '****@' || d
       WHEN length(l) <= 2 THEN substr(l, 1, 1) || '***@' || d
       ELSE substr(l, 1, 2) || '***@' || d END AS masked_email,
  CASE WHEN phone_number IS NULL THEN NULL
       WHEN length(phone_number) <= 4 THEN '***'
       ELSE substr(phone_number, 1, 4) || '***' || substr(phone_number, length(phone_number) - 1, 2) END AS masked_phone
FROM u
