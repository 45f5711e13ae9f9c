-- Distinct scheduled games per season.
SELECT season_code, count(DISTINCT game_code) AS games FROM games GROUP BY season_code
