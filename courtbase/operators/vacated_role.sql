-- Minutes and modern fantasy output each club lost per position from the previous season of its competition.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
g AS (SELECT DISTINCT season_code, game_code, utc_date, played, home_score, away_score FROM games),
seasons AS (
    SELECT DISTINCT season_code, regexp_extract(season_code, '^([A-Za-z]+)', 1) AS comp,
           CAST(regexp_extract(season_code, '^[A-Za-z]+(\d+)$', 1) AS INTEGER) AS yr
    FROM games
),
prev AS (
    SELECT * FROM (
        SELECT season_code, lag(season_code) OVER (PARTITION BY comp ORDER BY yr) AS prev_season FROM seasons
    ) WHERE prev_season IS NOT NULL
),
stab AS (
    SELECT j.season_code, j.person_code, j.team_code, p.position_name,
           round(sum(seconds_played) / count(*) / 60, 1) AS minutes_per_game
    FROM (SELECT l.* FROM l JOIN g USING (season_code, game_code)) j
    LEFT JOIN players p ON p.person_code = j.person_code
    WHERE seconds_played > 0
    GROUP BY j.season_code, j.person_code, j.team_code, p.position_name
),
f AS (
    SELECT l.season_code, l.person_code, l.seconds_played,
           CASE WHEN l.seconds_played = 0 THEN 0.0 ELSE round(
               points + rebounds_defensive + blocks_favour + fouls_received
               + 1.5 * (rebounds_offensive + assists + steals)
               - (fga - fgm) - (fta - ftm) - 1.5 * turnovers - 0.5 * blocks_against
               + CASE WHEN dc >= 4 THEN 100 WHEN dc = 3 THEN 30 WHEN dc = 2 THEN 10 ELSE 0 END
               + CASE WHEN won THEN 1.5 ELSE -1.5 END
               - CASE WHEN fouls_committed >= 5 THEN 5 ELSE 0 END, 2) END AS fm
    FROM (
        SELECT l.*,
               coalesce(CASE WHEN l.is_home THEN g.home_score > g.away_score ELSE g.away_score > g.home_score END, false) AS won,
               (l.points >= 10)::INT + (l.rebounds_total >= 10)::INT + (l.assists >= 10)::INT
                   + (l.steals >= 10)::INT + (l.blocks_favour >= 10)::INT AS dc
        FROM l JOIN g USING (season_code, game_code)
    ) l
),
fps AS (
    SELECT season_code, person_code, round(sum(round(fm * 100)) / count(*) / 100, 2) AS modern_per_game
    FROM f WHERE round(seconds_played / 60.0, 1) > 0 GROUP BY ALL
),
present AS (
    SELECT season_code, team_code, person_code FROM spells
    WHERE type = 'J' AND coalesce(trim(person_code), '') <> ''
    UNION
    SELECT season_code, team_code, person_code FROM l
),
clubs_now AS (SELECT DISTINCT season_code, team_code FROM present),
gone AS (
    SELECT p.season_code, s.team_code, s.person_code, s.position_name, s.minutes_per_game, fps.modern_per_game
    FROM prev p
    JOIN stab s ON s.season_code = p.prev_season
    JOIN clubs_now c ON c.season_code = p.season_code AND c.team_code = s.team_code
    LEFT JOIN fps ON fps.season_code = p.prev_season AND fps.person_code = s.person_code
    WHERE NOT EXISTS (
        SELECT 1 FROM present x
        WHERE x.season_code = p.season_code AND x.team_code = s.team_code AND x.person_code = s.person_code
    )
)
SELECT season_code, team_code, position_name, count(*) AS departed_players,
       round(sum(round(minutes_per_game * 10)) / 10, 1) AS vacated_minutes_per_game,
       round(sum(round(coalesce(modern_per_game, 0) * 100)) / 100, 1) AS vacated_fantasy_per_game,
       round(sum(round(minutes_per_game * 10)) / count(minutes_per_game) / 10, 1) AS avg_departed_minutes,
       max(minutes_per_game) AS biggest_departure_minutes
FROM gone
GROUP BY season_code, team_code, position_name
