-- Value over replacement per player and season: 8 teams, 13 players each, classic scoring.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
g AS (SELECT DISTINCT season_code, game_code, home_score, away_score FROM games),
j AS (
    SELECT l.*,
           coalesce(CASE WHEN l.is_home THEN g.home_score > g.away_score ELSE g.away_score > g.home_score END, false) AS team_won,
           (l.points >= 10)::INT + (l.rebounds_total >= 10)::INT + (l.assists >= 10)::INT
               + (l.steals >= 10)::INT + (l.blocks_favour >= 10)::INT AS double_count
    FROM l JOIN g ON l.season_code = g.season_code AND l.game_code = g.game_code
),
f AS (
    SELECT season_code, game_code, person_code, team_code, seconds_played / 60.0 AS minutes, double_count,
           CASE WHEN seconds_played = 0 THEN 0.0 ELSE round(
               points + rebounds_defensive + blocks_favour + fouls_received
               + 1.5 * (rebounds_offensive + assists + steals)
               - (fga - fgm) - (fta - ftm) - 1.5 * turnovers - 0.5 * blocks_against
               + CASE WHEN double_count >= 4 THEN 100 WHEN double_count = 3 THEN 30 WHEN double_count = 2 THEN 10 ELSE 0 END
               + CASE WHEN team_won THEN 1.5 ELSE -1.5 END
               - CASE WHEN fouls_committed >= 5 THEN 5 ELSE 0 END, 2) END AS fm,
           CASE WHEN seconds_played = 0 THEN 0.0 ELSE round(valuation * CASE WHEN team_won THEN 1.1 ELSE 0.9 END, 2) END AS fc
    FROM j
),
a AS (
    SELECT season_code, person_code, arg_max(team_code, game_code) AS team_code, count(*) AS games_played,
           round(sum(round(minutes * 60)) / count(*) / 60, 2) AS minutes_per_game,
           round(sum(round(fm * 100)) / 100, 1) AS modern_total,
           round(sum(round(fm * 100)) / count(*) / 100, 2) AS modern_per_game,
           round(stddev_samp(fm), 2) AS modern_stddev,
           round(quantile_cont(fm, 0.25), 2) AS modern_floor_p25,
           round(quantile_cont(fm, 0.75), 2) AS modern_ceiling_p75,
           round(sum(round(fc * 100)) / count(*) / 100, 2) AS classic_per_game,
           count(*) FILTER (WHERE double_count >= 2) AS double_doubles
    FROM f WHERE round(minutes, 1) > 0
    GROUP BY season_code, person_code
),
pool AS (
    SELECT a.*, p.name AS player_name, coalesce(p.position_name, 'Unknown') AS position,
           round(modern_per_game / nullif(modern_stddev, 0), 3) AS consistency_ratio,
           classic_per_game AS metric
    FROM a LEFT JOIN players p ON p.person_code = a.person_code
    WHERE games_played >= 5
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY season_code ORDER BY metric DESC, person_code) AS overall_rank,
           row_number() OVER (PARTITION BY season_code, position ORDER BY metric DESC, person_code) AS pos_rank
    FROM pool
),
share AS (
    SELECT season_code, position, count(*) / sum(count(*)) OVER (PARTITION BY season_code) AS share
    FROM ranked WHERE overall_rank <= 104 GROUP BY season_code, position
),
slotted AS (
    SELECT r.*, greatest(1, coalesce(CAST(round(104 * s.share) AS INTEGER), 0)) AS slots
    FROM ranked r LEFT JOIN share s ON s.season_code = r.season_code AND s.position = r.position
),
repl AS (
    SELECT season_code, position, min(metric) AS replacement_level
    FROM slotted WHERE pos_rank <= slots GROUP BY season_code, position
)
SELECT s.season_code, person_code, CAST(overall_rank AS INTEGER) AS overall_rank, CAST(pos_rank AS INTEGER) AS pos_rank,
       player_name, s.position, team_code, games_played, minutes_per_game, modern_per_game, modern_total,
       modern_stddev, modern_floor_p25, modern_ceiling_p75, consistency_ratio, double_doubles, classic_per_game,
       round(replacement_level, 2) AS replacement_level,
       round(metric - replacement_level, 2) AS vorp_per_game,
       round((metric - replacement_level) * games_played, 1) AS vorp_total,
       'classic' AS scoring_system, 8 AS league_teams, 13 AS roster_size
FROM slotted s JOIN repl r ON r.season_code = s.season_code AND r.position = s.position
