-- Csgo offer names with every team stored under their cleaned, aliased name.
WITH names AS (SELECT team1 AS name FROM offer_snapshots WHERE game = 'csgo' UNION SELECT team2 FROM offer_snapshots WHERE game = 'csgo'),
k AS (SELECT name, lower(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(name, 'Team', ''), 'Clan', ''), 'Gaming', ''), 'Esports', ''), 'eSports', ''), 'team', ''), 'clan', ''), 'gaming', ''), 'esports', ''), '^\s+|\s+$', '', 'g')) AS ck FROM names),
k2 AS (SELECT name, coalesce(a.canonical, ck) AS clean_key FROM k LEFT JOIN name_aliases a ON a.alias = k.ck),
t AS (SELECT lower(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS key, team_id FROM (SELECT DISTINCT * FROM squads) WHERE game = 'csgo'),
resolved AS (
  SELECT name, clean_key,
         coalesce(list_sort(list(DISTINCT t.team_id) FILTER (WHERE t.team_id IS NOT NULL)), CAST([] AS BIGINT[])) AS team_ids
  FROM k2 LEFT JOIN t ON t.key = k2.clean_key GROUP BY name, clean_key)
SELECT name, clean_key, team_ids FROM resolved
