-- Sides whose box-score points differ (null-safe) from that side's final score.
WITH t AS (SELECT DISTINCT * FROM box_teams),
g AS (SELECT DISTINCT season_code, game_code, home_score, away_score FROM games)
SELECT t.season_code, t.game_code, t.team_code, t.is_home, t.points AS team_points,
       CASE WHEN t.is_home THEN g.home_score ELSE g.away_score END AS final_score
FROM t JOIN g USING (season_code, game_code)
WHERE t.points IS DISTINCT FROM CASE WHEN t.is_home THEN g.home_score ELSE g.away_score END
