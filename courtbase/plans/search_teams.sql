-- Clubs whose seasonal or permanent name contains 'an', or whose code is 'an', newest season first.
SELECT DISTINCT season_code, team_code, team_name, club_permanent_name, country_name
FROM teams
WHERE strpos(lower(team_name), 'an') > 0 OR strpos(lower(club_permanent_name), 'an') > 0 OR lower(team_code) = 'an'
ORDER BY season_code DESC, team_code
LIMIT 50
