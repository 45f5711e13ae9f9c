-- Players whose name contains 'an' (any case), with the clubs of their lines; first ten by name.
WITH p AS (SELECT person_code, name FROM players WHERE strpos(lower(name), 'an') > 0),
t AS (
    SELECT person_code, array_to_string(list_sort(list_distinct(list(team_code))), ', ') AS teams
    FROM box_players WHERE person_code IN (SELECT person_code FROM p) GROUP BY person_code
)
SELECT p.person_code, p.name, coalesce(t.teams, '') AS teams
FROM p LEFT JOIN t USING (person_code)
ORDER BY p.name, p.person_code
LIMIT 10
