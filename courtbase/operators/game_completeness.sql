-- Per scheduled game: played, which detail feeds exist, and whether period play numbers are ordered.
WITH g AS (SELECT DISTINCT season_code, game_code, played FROM games),
p AS (
    SELECT season_code, game_code,
           CASE period_source WHEN 'FirstQuarter' THEN 1 WHEN 'SecondQuarter' THEN 2 WHEN 'ThirdQuarter' THEN 3
                WHEN 'ForthQuarter' THEN 4 WHEN 'ExtraTime' THEN 5 END AS period,
           number_of_play
    FROM plays
),
per AS (
    SELECT season_code, game_code, period, min(number_of_play) AS lo, max(number_of_play) AS hi
    FROM p WHERE period IS NOT NULL GROUP BY ALL
),
unsafe AS (
    SELECT DISTINCT season_code, game_code FROM (
        SELECT *, lag(hi) OVER (PARTITION BY season_code, game_code ORDER BY period) AS prev_hi FROM per
    ) WHERE lo <= prev_hi
)
SELECT g.season_code, g.game_code, g.played,
       EXISTS (SELECT 1 FROM box_players b WHERE b.season_code = g.season_code AND b.game_code = g.game_code) AS has_boxscore,
       EXISTS (SELECT 1 FROM shots s WHERE s.season_code = g.season_code AND s.game_code = g.game_code) AS has_shots,
       EXISTS (SELECT 1 FROM plays q WHERE q.season_code = g.season_code AND q.game_code = g.game_code) AS has_play_by_play,
       NOT EXISTS (SELECT 1 FROM unsafe u WHERE u.season_code = g.season_code AND u.game_code = g.game_code) AS lineup_safe
FROM g
