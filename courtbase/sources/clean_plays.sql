-- Distinct play rows with period numbers, trimmed codes and person codes from raw ids.
SELECT season_code, game_code,
       CAST(CASE period_source WHEN 'FirstQuarter' THEN 1 WHEN 'SecondQuarter' THEN 2 WHEN 'ThirdQuarter' THEN 3
            WHEN 'ForthQuarter' THEN 4 WHEN 'ExtraTime' THEN 5 END AS BIGINT) AS period,
       period_source,
       number_of_play AS play_number,
       nullif(trim(playtype), '') AS play_type,
       playinfo AS play_info,
       nullif(trim(codeteam), '') AS team_code,
       CASE WHEN nullif(trim(player_id), '') IS NULL THEN NULL
            WHEN length(trim(player_id)) > 1 AND starts_with(trim(player_id), 'P') THEN substr(trim(player_id), 2)
            ELSE trim(player_id) END AS person_code,
       player AS player_name,
       nullif(trim(dorsal), '') AS dorsal,
       minute,
       nullif(trim(markertime), '') AS marker_time,
       points_a AS score_home, points_b AS score_away,
       comment, received_at
FROM (SELECT DISTINCT * FROM plays)
