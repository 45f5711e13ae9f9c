-- Games whose field-goal shot rows differ from the two sides' box-score attempts.
WITH s AS (
    SELECT season_code, game_code,
           count(*) FILTER (WHERE nullif(trim(id_action), '') IN ('2FGA', '2FGM', '3FGA', '3FGM')) AS shot_fga
    FROM shots GROUP BY ALL
),
b AS (SELECT season_code, game_code, sum(fga) AS box_fga FROM (SELECT DISTINCT * FROM box_teams) GROUP BY ALL)
SELECT s.season_code, s.game_code, s.shot_fga, b.box_fga
FROM s JOIN b USING (season_code, game_code)
WHERE s.shot_fga IS DISTINCT FROM b.box_fga
