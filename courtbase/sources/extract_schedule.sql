-- Games once each, with the season year and both clubs' seasonal and permanent names.
WITH g AS (SELECT DISTINCT * FROM games),
     t AS (SELECT DISTINCT season_code, team_code, team_name, club_permanent_name FROM teams)
SELECT g.season_code, g.away_team_code, g.home_team_code, g.game_code, g.competition_code, g.round,
       g.utc_date, g.local_date, g.played, g.home_score, g.away_score, g.venue_name, g.attendance,
       TRY_CAST(NULLIF(regexp_extract(g.season_code, '^[A-Za-z]+(\d+)$', 1), '') AS INTEGER) AS year,
       h.team_name AS home_team_name, h.club_permanent_name AS home_club_name,
       a.team_name AS away_team_name, a.club_permanent_name AS away_club_name
FROM g
LEFT JOIN t h ON h.season_code = g.season_code AND h.team_code = g.home_team_code
LEFT JOIN t a ON a.season_code = g.season_code AND a.team_code = g.away_team_code
