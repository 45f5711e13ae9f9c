-- Ten best true-shooting percentages per season among players with at least 20 games played.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
a AS (
    SELECT season_code, person_code, arg_max(team_code, game_code) AS team_code,
           count(*) FILTER (WHERE seconds_played > 0) AS games_played,
           round(sum(points) / nullif(2 * (sum(fga) + 0.44 * sum(fta)), 0), 4) AS true_shooting_pct
    FROM l GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY season_code ORDER BY true_shooting_pct DESC, person_code) AS rnk
    FROM a WHERE games_played >= 20 AND true_shooting_pct IS NOT NULL
)
SELECT season_code, CAST(rnk AS INTEGER) AS rank, r.person_code, p.name AS player_name, team_code, games_played,
       true_shooting_pct
FROM r LEFT JOIN players p ON p.person_code = r.person_code
WHERE rnk <= 10
