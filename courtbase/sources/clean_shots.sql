-- Shot rows with trimmed codes, person codes from raw ids and boolean flags.
SELECT season_code, game_code, num_anot AS sequence,
       nullif(trim(team), '') AS team_code,
       CASE WHEN nullif(trim(id_player), '') IS NULL THEN NULL
            WHEN length(trim(id_player)) > 1 AND starts_with(trim(id_player), 'P') THEN substr(trim(id_player), 2)
            ELSE trim(id_player) END AS person_code,
       player AS player_name,
       nullif(trim(id_action), '') AS action_id,
       action, points, coord_x, coord_y,
       nullif(trim(zone), '') AS zone,
       coalesce(trim(fastbreak) = '1', false) AS is_fastbreak,
       coalesce(trim(second_chance) = '1', false) AS is_second_chance,
       coalesce(trim(points_off_turnover) = '1', false) AS is_points_off_turnover,
       minute,
       nullif(trim(console), '') AS console_clock,
       points_a AS score_home, points_b AS score_away,
       nullif(trim(utc), '') AS utc_raw
FROM shots
