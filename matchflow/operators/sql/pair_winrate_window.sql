-- Main-team win share per (name, c_name) on every LoL row.
WITH m AS (SELECT DISTINCT * FROM lol_matchups),
r AS (SELECT name, c_name, count(*) FILTER (WHERE main_team_won) / nullif(count(main_team_won), 0) AS w
      FROM m WHERE name IS NOT NULL AND c_name IS NOT NULL GROUP BY name, c_name)
SELECT m.match_url, m.team_id, m.name, m.c_name, m.main_team_won, r.w AS main_team_against_comp_winrate
FROM m LEFT JOIN r ON r.name = m.name AND r.c_name = m.c_name
