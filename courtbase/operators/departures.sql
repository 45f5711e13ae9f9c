-- Per club, players whose last E2025 spell was there and who are not on its E2026 squad.
WITH l AS (SELECT DISTINCT * FROM box_players WHERE person_code IS NOT NULL),
g AS (SELECT DISTINCT season_code, game_code, home_score, away_score, home_team_code, away_team_code FROM games),
sp AS (
    SELECT DISTINCT season_code, person_code, person_name AS player_name, team_code, team_name, start_date, end_date,
           position_name
    FROM spells WHERE type = 'J' AND coalesce(trim(person_code), '') <> ''
),
ls AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY person_code ORDER BY start_date DESC NULLS LAST, team_code) AS rn
        FROM sp WHERE season_code = 'E2025'
    ) WHERE rn = 1
),
ann AS (
    SELECT season_code, team_code, team_name, coalesce(trim(person_code), '') AS person_code, player_name,
           position_name AS position
    FROM announced WHERE type = 'J' AND season_code = 'E2026'
),
fpg AS (
    SELECT l.season_code, l.person_code, l.seconds_played,
           CASE WHEN l.seconds_played = 0 THEN 0.0 ELSE
               round(l.valuation * CASE WHEN coalesce(CASE WHEN l.is_home THEN g.home_score > g.away_score
                                                           ELSE g.away_score > g.home_score END, false)
                                   THEN 1.1 ELSE 0.9 END, 2) END AS fc
    FROM l JOIN g USING (season_code, game_code)
),
form AS (
    SELECT person_code, round(sum(round(fc * 100)) / count(*) / 100, 2) AS form_classic, count(*) AS form_games
    FROM fpg WHERE season_code = 'E2025' GROUP BY person_code
),
pss AS (
    SELECT l.person_code,
           round(sum(l.seconds_played) / 60.0, 1) AS minutes,
           count(*) FILTER (WHERE l.seconds_played > 0) AS games_played,
           round(100 * (sum(l.fga) + 0.44 * sum(l.fta) + sum(l.turnovers)) * (sum(t.seconds_played) / 60.0)
                 / nullif((sum(l.seconds_played) / 60.0) * (sum(t.fga) + 0.44 * sum(t.fta) + sum(t.turnovers)), 0), 2)
               AS usage_pct
    FROM l LEFT JOIN (SELECT DISTINCT * FROM box_teams) t
      ON t.season_code = l.season_code AND t.game_code = l.game_code AND t.team_code = l.team_code
    WHERE l.season_code = 'E2025'
    GROUP BY l.person_code
)
SELECT ls.team_code, ls.person_code, ls.player_name, ls.position_name,
       round(pss.minutes / nullif(pss.games_played, 0), 1) AS minutes_per_game, pss.usage_pct,
       f.form_classic, coalesce(f.form_games, 0) AS form_games
FROM ls LEFT JOIN pss USING (person_code) LEFT JOIN form f USING (person_code)
WHERE NOT EXISTS (SELECT 1 FROM ann a WHERE a.team_code = ls.team_code AND a.person_code = ls.person_code)
