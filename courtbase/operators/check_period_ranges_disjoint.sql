-- Periods whose first play number is not after the previous present period's last.
WITH p AS (
    SELECT season_code, game_code,
           CAST(CASE period_source WHEN 'FirstQuarter' THEN 1 WHEN 'SecondQuarter' THEN 2 WHEN 'ThirdQuarter' THEN 3
                WHEN 'ForthQuarter' THEN 4 WHEN 'ExtraTime' THEN 5 END AS BIGINT) AS period,
           number_of_play
    FROM plays
),
per AS (
    SELECT season_code, game_code, period, min(number_of_play) AS first_play, max(number_of_play) AS last_play
    FROM p WHERE period IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT *, lag(last_play) OVER (PARTITION BY season_code, game_code ORDER BY period) AS previous_last_play FROM per
)
SELECT season_code, game_code, period, first_play, previous_last_play FROM r WHERE first_play <= previous_last_play
