-- One row per players[] element with a non-empty person code, per side of the chosen bodies.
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
),
entries AS (
    SELECT season_code, game_code, is_home, unnest(json_extract(side, '$.players[*]')) AS p
    FROM sides
    WHERE json_type(side) = 'OBJECT'
)
SELECT season_code, game_code,
       trim(p ->> '$.player.person.code') AS person_code,
       trim(p ->> '$.player.club.code') AS team_code,
       is_home,
       trim(p ->> '$.player.dorsal') AS dorsal,
       coalesce(CAST(p ->> '$.stats.startFive' AS BOOLEAN) AND CAST(p ->> '$.stats.timePlayed' AS DOUBLE) > 0, false) AS is_starter,
       CAST(p ->> '$.stats.timePlayed' AS DOUBLE) AS seconds_played,
       CAST(p ->> '$.stats.valuation' AS DOUBLE) AS valuation,
       CAST(p ->> '$.stats.points' AS DOUBLE) AS points,
       CAST(p ->> '$.stats.fieldGoalsMade2' AS DOUBLE) AS fg2m,
       CAST(p ->> '$.stats.fieldGoalsAttempted2' AS DOUBLE) AS fg2a,
       CAST(p ->> '$.stats.fieldGoalsMade3' AS DOUBLE) AS fg3m,
       CAST(p ->> '$.stats.fieldGoalsAttempted3' AS DOUBLE) AS fg3a,
       CAST(p ->> '$.stats.freeThrowsMade' AS DOUBLE) AS ftm,
       CAST(p ->> '$.stats.freeThrowsAttempted' AS DOUBLE) AS fta,
       CAST(p ->> '$.stats.fieldGoalsMadeTotal' AS DOUBLE) AS fgm,
       CAST(p ->> '$.stats.fieldGoalsAttemptedTotal' AS DOUBLE) AS fga,
       CAST(p ->> '$.stats.totalRebounds' AS DOUBLE) AS rebounds_total,
       CAST(p ->> '$.stats.defensiveRebounds' AS DOUBLE) AS rebounds_defensive,
       CAST(p ->> '$.stats.offensiveRebounds' AS DOUBLE) AS rebounds_offensive,
       CAST(p ->> '$.stats.assistances' AS DOUBLE) AS assists,
       CAST(p ->> '$.stats.steals' AS DOUBLE) AS steals,
       CAST(p ->> '$.stats.turnovers' AS DOUBLE) AS turnovers,
       CAST(p ->> '$.stats.blocksFavour' AS DOUBLE) AS blocks_favour,
       CAST(p ->> '$.stats.blocksAgainst' AS DOUBLE) AS blocks_against,
       CAST(p ->> '$.stats.foulsCommited' AS DOUBLE) AS fouls_committed,
       CAST(p ->> '$.stats.foulsReceived' AS DOUBLE) AS fouls_received,
       CAST(p ->> '$.stats.plusMinus' AS DOUBLE) AS plus_minus
FROM entries
WHERE coalesce(trim(p ->> '$.player.person.code'), '') <> ''
