-- E.164 validity of stored phones and the placeholder e-mail and name of phone sign-ups.
SELECT id,
  coalesce(regexp_full_match(regexp_replace(phone_number, '^[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'), '\+[1-9][0-9]{7,14}'), false) AS phone_valid,
  replace(regexp_replace(phone_number, '[^0-9+]', '', 'g'), '+', 'plus') || '@phone.example.local' AS placeholder_email,
  phone_number AS placeholder_name
FROM app_users WHERE phone_number IS NOT NULL
