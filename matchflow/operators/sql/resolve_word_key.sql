-- Dota offer names with the smallest team id of an equal word key.
WITH names AS (SELECT team1 AS name FROM offer_snapshots WHERE game = 'dota' UNION SELECT team2 FROM offer_snapshots WHERE game = 'dota'),
t AS (SELECT team_id, lower(regexp_replace(team_name, '[^\p{L}\p{N}_]+', '', 'g')) AS k FROM (SELECT DISTINCT * FROM squads) WHERE game = 'dota'),
g AS (SELECT k, min(team_id) AS team_id, count(*) AS n FROM t WHERE length(k) > 0 GROUP BY k),
exact AS (SELECT name, lower(regexp_replace(name, '[^\p{L}\p{N}_]+', '', 'g')) AS word_key, g.team_id, CAST(coalesce(g.n, 0) AS BIGINT) AS n_candidates
          FROM names LEFT JOIN g ON g.k = lower(regexp_replace(name, '[^\p{L}\p{N}_]+', '', 'g')))
SELECT * FROM exact
