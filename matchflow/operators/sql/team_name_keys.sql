-- Normalized name, clean key with aliases and word key of every team.
WITH k AS (
  SELECT team_id, game, lower(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS normalized, lower(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(team_name, 'Team', ''), 'Clan', ''), 'Gaming', ''), 'Esports', ''), 'eSports', ''), 'team', ''), 'clan', ''), 'gaming', ''), 'esports', ''), '^\s+|\s+$', '', 'g')) AS ck,
         lower(regexp_replace(team_name, '[^\p{L}\p{N}_]+', '', 'g')) AS word_key
  FROM (SELECT DISTINCT * FROM squads))
SELECT team_id, game, normalized, coalesce(a.canonical, ck) AS clean_key, word_key
FROM k LEFT JOIN name_aliases a ON a.alias = k.ck
