-- Distinct player spells (type J) with a non-empty trimmed person code.
SELECT DISTINCT season_code, person_code, person_name AS player_name, team_code, team_name, start_date, end_date,
       previous_team, is_active, dorsal, position_name
FROM spells
WHERE type = 'J' AND coalesce(trim(person_code), '') <> ''
