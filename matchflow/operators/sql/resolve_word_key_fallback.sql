-- Dota offer names by equal word key, else the shortest containing key.
WITH names AS (SELECT team1 AS name FROM offer_snapshots WHERE game = 'dota' UNION SELECT team2 FROM offer_snapshots WHERE game = 'dota'),
t AS (SELECT team_id, lower(regexp_replace(team_name, '[^\p{L}\p{N}_]+', '', 'g')) AS k FROM (SELECT DISTINCT * FROM squads) WHERE game = 'dota'),
g AS (SELECT k, min(team_id) AS team_id, count(*) AS n FROM t WHERE length(k) > 0 GROUP BY k),
exact AS (SELECT name, lower(regexp_replace(name, '[^\p{L}\p{N}_]+', '', 'g')) AS word_key, g.team_id, CAST(coalesce(g.n, 0) AS BIGINT) AS n_candidates
          FROM names LEFT JOIN g ON g.k = lower(regexp_replace(name, '[^\p{L}\p{N}_]+', '', 'g'))),
cont AS (
  SELECT e.name, t.team_id,
         row_number() OVER (PARTITION BY e.name ORDER BY length(t.k), t.team_id) AS rn
  FROM exact e JOIN t ON length(t.k) > 0 AND contains(t.k, e.word_key)
  WHERE e.team_id IS NULL AND length(e.word_key) > 0)
SELECT e.name, e.word_key, coalesce(e.team_id, c.team_id) AS team_id,
       CASE WHEN e.team_id IS NOT NULL THEN 'exact' WHEN c.team_id IS NOT NULL THEN 'contains' END AS how
FROM exact e LEFT JOIN cont c ON c.name = e.name AND c.rn = 1
