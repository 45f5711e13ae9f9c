-- Distinct competition and season pairs of the schedule, with the season's year.
SELECT DISTINCT competition_code, season_code,
       CAST(regexp_extract(season_code, '^[A-Za-z]+(\d+)$', 1) AS INTEGER) AS year
FROM games
