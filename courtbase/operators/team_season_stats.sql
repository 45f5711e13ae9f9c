-- Possessions, ratings and Four Factors per club and season, each side paired with its opponent.
WITH t AS (SELECT DISTINCT * FROM box_teams),
pair AS (
    SELECT a.season_code, a.team_code,
           a.points, a.fga, a.fta, a.fgm, a.fg3m, a.rebounds_offensive, a.rebounds_defensive, a.turnovers,
           b.points AS o_points, b.fga AS o_fga, b.fta AS o_fta, b.fgm AS o_fgm, b.fg3m AS o_fg3m,
           b.rebounds_offensive AS o_oreb, b.rebounds_defensive AS o_dreb, b.turnovers AS o_tov,
           ((a.fga + 0.44 * a.fta - a.rebounds_offensive + a.turnovers)
            + (b.fga + 0.44 * b.fta - b.rebounds_offensive + b.turnovers)) / 2.0 AS poss
    FROM t a JOIN t b ON a.season_code = b.season_code AND a.game_code = b.game_code AND a.is_home <> b.is_home
),
s AS (
    SELECT season_code, team_code, count(*) AS games, sum(round(poss * 1000)) / 1000 AS poss,
           sum(points) AS points, sum(fga) AS fga, sum(fta) AS fta, sum(fgm) AS fgm, sum(fg3m) AS fg3m,
           sum(rebounds_offensive) AS oreb, sum(rebounds_defensive) AS dreb, sum(turnovers) AS tov,
           sum(o_points) AS o_points, sum(o_fga) AS o_fga, sum(o_fta) AS o_fta, sum(o_fgm) AS o_fgm,
           sum(o_fg3m) AS o_fg3m, sum(o_oreb) AS o_oreb, sum(o_dreb) AS o_dreb, sum(o_tov) AS o_tov
    FROM pair GROUP BY season_code, team_code
),
names AS (SELECT DISTINCT season_code, team_code, team_name FROM teams)
SELECT s.season_code, s.team_code, n.team_name, games,
       round(poss, 1) AS possessions,
       round(100 * points / nullif(poss, 0), 2) AS offensive_rating,
       round(100 * o_points / nullif(poss, 0), 2) AS defensive_rating,
       points,
       round(points / nullif(games, 0), 2) AS points_per_game,
       round((fgm + 0.5 * fg3m) / nullif(fga, 0), 4) AS efg_pct,
       round(tov / nullif(fga + 0.44 * fta + tov, 0), 4) AS tov_pct,
       round(oreb / nullif(oreb + o_dreb, 0), 4) AS oreb_pct,
       round(fta / nullif(fga, 0), 4) AS ft_rate,
       o_points AS opp_points,
       round(o_points / nullif(games, 0), 2) AS opp_points_per_game,
       round((o_fgm + 0.5 * o_fg3m) / nullif(o_fga, 0), 4) AS opp_efg_pct,
       round(o_tov / nullif(o_fga + 0.44 * o_fta + o_tov, 0), 4) AS opp_tov_pct,
       round(o_oreb / nullif(o_oreb + dreb, 0), 4) AS opp_oreb_pct,
       round(o_fta / nullif(o_fga, 0), 4) AS opp_ft_rate
FROM s LEFT JOIN names n ON n.season_code = s.season_code AND n.team_code = s.team_code
