-- Rotation depth, minute concentration and style per coach and season.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
t AS (SELECT DISTINCT * FROM box_teams),
side AS (
    SELECT season_code, game_code, is_home,
           count(*) FILTER (WHERE seconds_played / 60.0 > 0) AS used,
           count(*) FILTER (WHERE seconds_played / 60.0 >= 15) AS p15,
           count(*) FILTER (WHERE seconds_played / 60.0 >= 20) AS p20,
           max(seconds_played / 60.0) AS top,
           sum((seconds_played / 60.0) * (seconds_played / 60.0)) / nullif(sum(seconds_played / 60.0) * sum(seconds_played / 60.0), 0) AS hhi
    FROM l GROUP BY ALL
),
j AS (
    SELECT t.season_code, t.game_code, t.team_code, t.coach_code, t.coach_name, s.used, s.p15, s.p20, s.top, s.hhi
    FROM t JOIN side s ON s.season_code = t.season_code AND s.game_code = t.game_code AND s.is_home = t.is_home
    WHERE t.coach_code IS NOT NULL
),
prof AS (
    SELECT season_code, coach_code, min(coach_name) AS coach_name, arg_max(team_code, game_code) AS team_code,
           count(*) AS games_coached,
           round(avg(used), 2) AS avg_players_used, round(avg(p15), 2) AS avg_players_15plus,
           round(avg(p20), 2) AS avg_players_20plus,
           round(sum(round(top * 60)) / count(top) / 60, 1) AS avg_top_minutes,
           round(avg(hhi), 4) AS minute_concentration
    FROM j GROUP BY season_code, coach_code
)
SELECT *,
       CASE WHEN games_coached < 10 THEN 'insufficient_data'
            ELSE ['deep', 'balanced', 'short'][ntile(3) OVER (PARTITION BY season_code
                 ORDER BY CASE WHEN games_coached >= 10 THEN 1 ELSE 0 END DESC, avg_players_15plus DESC NULLS LAST, coach_code)]
       END AS rotation_style
FROM prof
