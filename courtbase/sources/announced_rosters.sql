-- Announced players normalised for joins; a missing code is the empty string.
SELECT season_code, team_code, team_name,
       coalesce(trim(person_code), '') AS person_code,
       player_name,
       position_name AS position,
       nullif(trim(dorsal), '') AS dorsal,
       CASE WHEN coalesce(end_date, '') = '' THEN NULL ELSE left(end_date, 10) END AS contract_until,
       coalesce(trim(person_code), '') <> '' AS has_person_code
FROM announced
WHERE type = 'J'
