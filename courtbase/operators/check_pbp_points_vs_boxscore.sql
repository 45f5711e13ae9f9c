-- Sides of games with plays whose scoring plays do not add up to the box-score points.
WITH p AS (
    SELECT DISTINCT * FROM plays
),
per AS (
    SELECT season_code, game_code, nullif(trim(codeteam), '') AS team_code,
           sum(CASE nullif(trim(playtype), '') WHEN '2FGM' THEN 2 WHEN '3FGM' THEN 3 WHEN 'FTM' THEN 1 ELSE 0 END) AS pts
    FROM p WHERE nullif(trim(codeteam), '') IS NOT NULL GROUP BY ALL
),
games_with_plays AS (SELECT DISTINCT season_code, game_code FROM p),
t AS (SELECT DISTINCT * FROM box_teams)
SELECT t.season_code, t.game_code, t.team_code, CAST(coalesce(per.pts, 0) AS BIGINT) AS pbp_points, t.points AS team_points
FROM t
JOIN games_with_plays w ON w.season_code = t.season_code AND w.game_code = t.game_code
LEFT JOIN per ON per.season_code = t.season_code AND per.game_code = t.game_code AND per.team_code = t.team_code
WHERE coalesce(per.pts, 0) IS DISTINCT FROM t.points
