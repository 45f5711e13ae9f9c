-- One row per side present in the chosen bodies, with the side's total stats.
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
       CAST(side ->> '$.total.timePlayed' AS DOUBLE) AS seconds_played,
       CAST(side ->> '$.total.valuation' AS DOUBLE) AS valuation,
       CAST(side ->> '$.total.points' AS DOUBLE) AS points,
       CAST(side ->> '$.total.fieldGoalsMade2' AS DOUBLE) AS fg2m,
       CAST(side ->> '$.total.fieldGoalsAttempted2' AS DOUBLE) AS fg2a,
       CAST(side ->> '$.total.fieldGoalsMade3' AS DOUBLE) AS fg3m,
       CAST(side ->> '$.total.fieldGoalsAttempted3' AS DOUBLE) AS fg3a,
       CAST(side ->> '$.total.freeThrowsMade' AS DOUBLE) AS ftm,
       CAST(side ->> '$.total.freeThrowsAttempted' AS DOUBLE) AS fta,
       CAST(side ->> '$.total.fieldGoalsMadeTotal' AS DOUBLE) AS fgm,
       CAST(side ->> '$.total.fieldGoalsAttemptedTotal' AS DOUBLE) AS fga,
       CAST(side ->> '$.total.totalRebounds' AS DOUBLE) AS rebounds_total,
       CAST(side ->> '$.total.defensiveRebounds' AS DOUBLE) AS rebounds_defensive,
       CAST(side ->> '$.total.offensiveRebounds' AS DOUBLE) AS rebounds_offensive,
       CAST(side ->> '$.total.assistances' AS DOUBLE) AS assists,
       CAST(side ->> '$.total.steals' AS DOUBLE) AS steals,
       CAST(side ->> '$.total.turnovers' AS DOUBLE) AS turnovers,
       CAST(side ->> '$.total.blocksFavour' AS DOUBLE) AS blocks_favour,
       CAST(side ->> '$.total.blocksAgainst' AS DOUBLE) AS blocks_against,
       CAST(side ->> '$.total.foulsCommited' AS DOUBLE) AS fouls_committed,
       CAST(side ->> '$.total.foulsReceived' AS DOUBLE) AS fouls_received,
       CAST(side ->> '$.total.plusMinus' AS DOUBLE) AS plus_minus
FROM sides
WHERE json_type(side) = 'OBJECT'
