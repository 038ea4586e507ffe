-- The archived profiles in the form that scoring takes.
SELECT card_number AS profile_key, * EXCLUDE (card_number, target) FROM archived_profiles
