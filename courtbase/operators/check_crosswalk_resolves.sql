-- Shot and play person codes missing from the person dimension of the box-score responses.
WITH chosen AS (
    SELECT url, arg_max(body, fetched_at) AS body
    FROM stat_feeds
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    GROUP BY url
),
sides AS (
    SELECT json_extract(body, s.path) AS side
    FROM chosen, (VALUES ('$.local'), ('$.road')) AS s(path)
),
people AS (
    SELECT DISTINCT trim(p ->> '$.player.person.code') AS person_code
    FROM (SELECT unnest(json_extract(side, '$.players[*]')) AS p FROM sides WHERE json_type(side) = 'OBJECT')
    WHERE coalesce(trim(p ->> '$.player.person.code'), '') <> ''
),
ids AS (
    SELECT 'shots' AS feed, id_player AS raw FROM shots
    UNION ALL
    SELECT 'plays' AS feed, player_id AS raw FROM (SELECT DISTINCT * FROM plays)
),
codes AS (
    SELECT feed,
           CASE WHEN nullif(trim(raw), '') IS NULL THEN NULL
                WHEN length(trim(raw)) > 1 AND starts_with(trim(raw), 'P') THEN substr(trim(raw), 2)
                ELSE trim(raw) END AS person_code
    FROM ids
)
SELECT feed, person_code, count(*) AS rows
FROM codes
WHERE person_code IS NOT NULL AND person_code NOT IN ('CO_A', 'CO_B')
  AND person_code NOT IN (SELECT person_code FROM people)
GROUP BY feed, person_code
