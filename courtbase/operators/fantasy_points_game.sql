-- Modern and classic fantasy score per player line of a scheduled game.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
g AS (SELECT DISTINCT season_code, game_code, round, utc_date, home_score, away_score FROM games),
j AS (
    SELECT l.*, g.round, g.utc_date,
           coalesce(CASE WHEN l.is_home THEN g.home_score > g.away_score ELSE g.away_score > g.home_score END, false) AS team_won,
           CAST((l.points >= 10)::INT + (l.rebounds_total >= 10)::INT + (l.assists >= 10)::INT
                + (l.steals >= 10)::INT + (l.blocks_favour >= 10)::INT AS INTEGER) AS double_count
    FROM l JOIN g ON l.season_code = g.season_code AND l.game_code = g.game_code
)
SELECT season_code, game_code, person_code, team_code, is_home, round, utc_date,
       seconds_played / 60.0 AS minutes,
       points, rebounds_total, assists, steals, blocks_favour, turnovers, fouls_committed, fouls_received,
       fga - fgm AS missed_fg, fta - ftm AS missed_ft, valuation AS pir, double_count,
       CASE WHEN seconds_played = 0 THEN 0.0 ELSE round(
           points + rebounds_defensive + blocks_favour + fouls_received
           + 1.5 * (rebounds_offensive + assists + steals)
           - (fga - fgm) - (fta - ftm) - 1.5 * turnovers - 0.5 * blocks_against
           + CASE WHEN double_count >= 4 THEN 100 WHEN double_count = 3 THEN 30 WHEN double_count = 2 THEN 10 ELSE 0 END
           + CASE WHEN team_won THEN 1.5 ELSE -1.5 END
           - CASE WHEN fouls_committed >= 5 THEN 5 ELSE 0 END, 2) END AS fantasy_modern,
       CASE WHEN seconds_played = 0 THEN 0.0 ELSE round(valuation * CASE WHEN team_won THEN 1.1 ELSE 0.9 END, 2) END
           AS fantasy_classic,
       team_won
FROM j
