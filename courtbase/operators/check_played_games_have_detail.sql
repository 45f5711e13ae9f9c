-- Played games lacking a box score, shots or plays.
WITH g AS (SELECT DISTINCT season_code, game_code, played FROM games),
c AS (
    SELECT g.season_code, g.game_code, g.played,
           EXISTS (SELECT 1 FROM box_players b WHERE b.season_code = g.season_code AND b.game_code = g.game_code) AS has_boxscore,
           EXISTS (SELECT 1 FROM shots s WHERE s.season_code = g.season_code AND s.game_code = g.game_code) AS has_shots,
           EXISTS (SELECT 1 FROM plays q WHERE q.season_code = g.season_code AND q.game_code = g.game_code) AS has_play_by_play
    FROM g
)
SELECT season_code, game_code, has_boxscore, has_shots, has_play_by_play
FROM c WHERE played AND NOT (has_boxscore AND has_shots AND has_play_by_play)
