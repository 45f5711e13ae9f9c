-- Field-goal attempts, makes, FG%, points and mean location per player, club and zone.
WITH s AS (
    SELECT season_code,
           CASE WHEN nullif(trim(id_player), '') IS NULL THEN NULL
                WHEN length(trim(id_player)) > 1 AND starts_with(trim(id_player), 'P') THEN substr(trim(id_player), 2)
                ELSE trim(id_player) END AS person_code,
           nullif(trim(team), '') AS team_code,
           nullif(trim(zone), '') AS zone,
           points, coord_x, coord_y
    FROM shots
    WHERE nullif(trim(id_action), '') IN ('2FGA', '2FGM', '3FGA', '3FGM')
)
SELECT season_code, person_code, team_code, zone,
       CASE zone WHEN 'A' THEN 'Restricted area' WHEN 'B' THEN 'Paint (non-RA)' WHEN 'C' THEN 'Mid-range baseline'
                 WHEN 'D' THEN 'Mid-range wing' WHEN 'E' THEN 'Mid-range top' WHEN 'F' THEN 'Corner 3'
                 WHEN 'G' THEN 'Wing 3' WHEN 'H' THEN 'Above-break 3' WHEN 'I' THEN 'Deep 3' WHEN 'J' THEN 'Backcourt'
                 ELSE 'Unknown' END AS zone_name,
       count(*) AS attempts,
       count(*) FILTER (WHERE points > 0) AS makes,
       round(count(*) FILTER (WHERE points > 0) / count(*), 4) AS fg_pct,
       sum(points) AS points,
       round(avg(coord_x), 1) AS avg_x,
       round(avg(coord_y), 1) AS avg_y
FROM s
GROUP BY season_code, person_code, team_code, zone
