-- Each distinct raw player id of the live feeds and the person code it resolves to.
WITH ids AS (
    SELECT DISTINCT 'shots' AS feed, id_player AS raw_id FROM shots WHERE id_player IS NOT NULL
    UNION
    SELECT DISTINCT 'plays' AS feed, player_id AS raw_id FROM plays WHERE player_id IS NOT NULL
)
SELECT feed, raw_id,
       CASE WHEN nullif(trim(raw_id), '') IS NULL THEN NULL
            WHEN length(trim(raw_id)) > 1 AND starts_with(trim(raw_id), 'P') THEN substr(trim(raw_id), 2)
            ELSE trim(raw_id) END AS person_code
FROM ids
