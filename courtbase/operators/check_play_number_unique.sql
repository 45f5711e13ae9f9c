-- Play numbers that occur more than once in a game after dropping redelivered copies.
SELECT season_code, game_code, number_of_play AS play_number, count(*) AS occurrences
FROM (SELECT DISTINCT * FROM plays)
GROUP BY ALL
HAVING count(*) > 1
