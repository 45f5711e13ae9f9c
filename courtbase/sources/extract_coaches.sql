-- Head coach per side whose trimmed coach code is non-empty.
WITH chosen AS (
    SELECT url, arg_max(body, fetched_at) AS body
    FROM stat_feeds
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    GROUP BY url
),
sides AS (
    SELECT regexp_extract(url, '/seasons/([^/]+)/', 1) AS season_code,
           CAST(regexp_extract(url, '/games/(\d+)', 1) AS BIGINT) AS game_code,
           s.is_home,
           json_extract(body, s.path) AS side
    FROM chosen, (VALUES (true, '$.local'), (false, '$.road')) AS s(is_home, path)
)
SELECT season_code, game_code,
       list_filter(
           list_transform(json_extract(side, '$.players[*]'), lambda x: nullif(trim(x ->> '$.player.club.code'), '')),
           lambda x: x IS NOT NULL
       )[1] AS team_code,
       is_home,
       trim(side ->> '$.coach.code') AS coach_code,
       side ->> '$.coach.name' AS coach_name
FROM sides
WHERE json_type(side) = 'OBJECT' AND coalesce(trim(side ->> '$.coach.code'), '') <> ''
