-- First sighting of each person code: by competition, season, game, side (home first), list position.
WITH chosen AS (
    SELECT url, arg_max(body, fetched_at) AS body
    FROM stat_feeds
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    GROUP BY url
),
sides AS (
    SELECT regexp_extract(url, '/seasons/([^/]+)/', 1) AS season_code,
           CAST(regexp_extract(url, '/games/(\d+)', 1) AS BIGINT) AS game_code,
           s.side_order,
           json_extract(body, s.path) AS side
    FROM chosen, (VALUES (0, '$.local'), (1, '$.road')) AS s(side_order, path)
),
lists AS (
    SELECT season_code, game_code, side_order, json_extract(side, '$.players[*]') AS ps
    FROM sides WHERE json_type(side) = 'OBJECT'
),
entries AS (
    SELECT season_code, game_code, side_order, unnest(ps) AS p, generate_subscripts(ps, 1) AS pos
    FROM lists
)
SELECT trim(p ->> '$.player.person.code') AS person_code,
       arg_min({'name': p ->> '$.player.person.name', 'pos': p ->> '$.player.positionName'},
               (left(season_code, 1), season_code, game_code, side_order, pos)).name AS name,
       arg_min({'name': p ->> '$.player.person.name', 'pos': p ->> '$.player.positionName'},
               (left(season_code, 1), season_code, game_code, side_order, pos)).pos AS position_name
FROM entries
WHERE coalesce(trim(p ->> '$.player.person.code'), '') <> ''
GROUP BY 1
