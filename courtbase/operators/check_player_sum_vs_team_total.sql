-- Sides whose player points do not add up to the team total.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
t AS (SELECT DISTINCT * FROM box_teams),
s AS (SELECT season_code, game_code, is_home, sum(points) AS player_points FROM l GROUP BY ALL)
SELECT s.season_code, s.game_code, s.is_home, s.player_points, t.points AS team_points
FROM s JOIN t USING (season_code, game_code, is_home)
WHERE s.player_points IS DISTINCT FROM t.points
