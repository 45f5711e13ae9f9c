-- Per season with played games: how many played games have each detail feed and a safe play order.
WITH g AS (SELECT DISTINCT season_code, game_code, played FROM games),
per AS (
    SELECT season_code, game_code,
           CASE period_source WHEN 'FirstQuarter' THEN 1 WHEN 'SecondQuarter' THEN 2 WHEN 'ThirdQuarter' THEN 3
                WHEN 'ForthQuarter' THEN 4 WHEN 'ExtraTime' THEN 5 END AS period,
           min(number_of_play) AS lo, max(number_of_play) AS hi
    FROM plays GROUP BY ALL
),
unsafe AS (
    SELECT DISTINCT season_code, game_code FROM (
        SELECT *, lag(hi) OVER (PARTITION BY season_code, game_code ORDER BY period) AS prev_hi
        FROM per WHERE period IS NOT NULL
    ) WHERE lo <= prev_hi
),
c AS (
    SELECT g.*,
           EXISTS (SELECT 1 FROM box_players b WHERE b.season_code = g.season_code AND b.game_code = g.game_code) AS hb,
           EXISTS (SELECT 1 FROM shots s WHERE s.season_code = g.season_code AND s.game_code = g.game_code) AS hs,
           EXISTS (SELECT 1 FROM plays q WHERE q.season_code = g.season_code AND q.game_code = g.game_code) AS hp,
           NOT EXISTS (SELECT 1 FROM unsafe u WHERE u.season_code = g.season_code AND u.game_code = g.game_code) AS safe
    FROM g
)
SELECT season_code, count(*) AS played_games, count(*) FILTER (WHERE hb) AS with_boxscore,
       count(*) FILTER (WHERE hs) AS with_shots, count(*) FILTER (WHERE hp) AS with_play_by_play,
       count(*) FILTER (WHERE safe) AS lineup_safe
FROM c WHERE played GROUP BY season_code
