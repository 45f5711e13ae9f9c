-- Per season: scheduled, played and loaded games, and played games without a loaded box score.
WITH g AS (SELECT DISTINCT season_code, game_code, played FROM games),
chosen AS (
    SELECT url, arg_max(body, fetched_at) AS body
    FROM stat_feeds
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    GROUP BY url
),
loaded AS (
    SELECT DISTINCT regexp_extract(url, '/seasons/([^/]+)/', 1) AS season_code,
           CAST(regexp_extract(url, '/games/(\d+)', 1) AS BIGINT) AS game_code
    FROM chosen
    WHERE coalesce(json_array_length(json_extract(body, '$.local.players')), 0) > 0
)
SELECT g.season_code,
       count(DISTINCT g.game_code) AS games_scheduled,
       count(DISTINCT g.game_code) FILTER (WHERE g.played) AS games_played,
       count(DISTINCT g.game_code) FILTER (WHERE l.game_code IS NOT NULL) AS games_loaded,
       count(DISTINCT g.game_code) FILTER (WHERE g.played AND l.game_code IS NULL) AS games_skipped
FROM g LEFT JOIN loaded l USING (season_code, game_code)
GROUP BY g.season_code
