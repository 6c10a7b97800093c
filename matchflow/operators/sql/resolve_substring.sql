-- Lol offer names with one team whose lower-cased name contains them.
WITH names AS (SELECT team1 AS name FROM offer_snapshots WHERE game = 'lol' UNION SELECT team2 FROM offer_snapshots WHERE game = 'lol'),
keyed AS (SELECT name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS key FROM names),
t AS (SELECT team_id, team_name, lower(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS n FROM (SELECT DISTINCT * FROM squads) WHERE game = 'lol'),
cand AS (
  SELECT keyed.name, t.team_id, t.team_name,
         row_number() OVER (PARTITION BY keyed.name ORDER BY (t.n <> keyed.key), length(t.n), t.n, t.team_id) AS rn
  FROM keyed JOIN t ON length(keyed.key) > 0 AND contains(t.n, keyed.key)),
resolved AS (SELECT keyed.name, cand.team_id, cand.team_name FROM keyed LEFT JOIN cand ON cand.name = keyed.name AND cand.rn = 1)
SELECT * FROM resolved
