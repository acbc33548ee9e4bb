-- Profile columns of every user, without the image.
SELECT id, name, email, email_verified, phone_number, phone_number_verified, created_at, updated_at FROM app_users
