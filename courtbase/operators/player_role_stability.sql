-- Availability and minute stability per player, club and season.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
g AS (SELECT DISTINCT season_code, game_code, utc_date, played FROM games),
j AS (SELECT l.*, g.utc_date, g.played FROM l JOIN g USING (season_code, game_code)),
tg AS (SELECT season_code, team_code, count(DISTINCT utc_date) AS team_games FROM j WHERE played GROUP BY ALL),
per AS (
    SELECT season_code, person_code, team_code, count(*) AS games_played,
           sum(seconds_played) / count(*) / 60 AS mean_m,
           stddev_samp(seconds_played / 60.0) AS sd, min(seconds_played / 60.0) AS lo, max(seconds_played / 60.0) AS hi,
           sum(seconds_played) / 60 AS total
    FROM j WHERE seconds_played > 0 GROUP BY ALL
)
SELECT per.season_code, per.person_code, per.team_code, p.name AS player_name, p.position_name,
       coalesce(tg.team_games, 0) AS team_games, games_played,
       round(games_played / nullif(tg.team_games, 0), 3) AS availability,
       round(mean_m, 1) AS minutes_per_game, round(sd, 2) AS minutes_stddev,
       round(lo, 1) AS minutes_worst, round(hi, 1) AS minutes_best,
       round(total / nullif(200.0 * tg.team_games, 0), 4) AS team_minute_share
FROM per
LEFT JOIN tg ON tg.season_code = per.season_code AND tg.team_code = per.team_code
LEFT JOIN players p ON p.person_code = per.person_code
