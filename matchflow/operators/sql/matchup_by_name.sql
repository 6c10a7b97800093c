-- Profiles of the two LoL teams named in each offer, side by side.
WITH names AS (SELECT team1 AS name FROM offer_snapshots WHERE game = 'lol' UNION SELECT team2 FROM offer_snapshots WHERE game = 'lol'),
keyed AS (SELECT name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS key FROM names),
t AS (SELECT team_id, team_name, lower(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS n FROM (SELECT DISTINCT * FROM squads) WHERE game = 'lol'),
cand AS (
  SELECT keyed.name, t.team_id, t.team_name,
         row_number() OVER (PARTITION BY keyed.name ORDER BY (t.n <> keyed.key), length(t.n), t.n, t.team_id) AS rn
  FROM keyed JOIN t ON length(keyed.key) > 0 AND contains(t.n, keyed.key)),
resolved AS (SELECT keyed.name, cand.team_id, cand.team_name FROM keyed LEFT JOIN cand ON cand.name = keyed.name AND cand.rn = 1),
prof AS (SELECT name, avg(avg) AS avg, avg(gold_per_minute) AS gold_per_minute, avg(gold_differential_per_minute) AS gold_differential_per_minute, avg(gold_differential_at_15) AS gold_differential_at_15, avg(cs_differential_at_15) AS cs_differential_at_15, avg(tower_differential_at_15) AS tower_differential_at_15, avg(tower_ratio) AS tower_ratio, avg(first_tower) AS first_tower, avg(damage_per_minute) AS damage_per_minute, avg(kills_per_game) AS kills_per_game, avg(deaths_per_game) AS deaths_per_game, avg(kda) AS kda, avg(dragon_game) AS dragon_game, avg(dragons_15) AS dragons_15, avg(nashors_game) AS nashors_game, avg(cs_per_minute) AS cs_per_minute, avg(wards_per_minute) AS wards_per_minute FROM (SELECT DISTINCT * FROM lol_averaged) WHERE name IS NOT NULL GROUP BY name),
o AS (SELECT DISTINCT snapshot_id AS offer_id, team1, team2 FROM offer_snapshots WHERE game = 'lol'),
sides AS (
  SELECT o.offer_id, lower(regexp_replace(r1.team_name, '^\s+|\s+$', '', 'g')) AS name, lower(regexp_replace(r2.team_name, '^\s+|\s+$', '', 'g')) AS c_name
  FROM o LEFT JOIN resolved r1 ON r1.name = o.team1 LEFT JOIN resolved r2 ON r2.name = o.team2)
SELECT s.offer_id, s.name, s.c_name, a.avg, a.gold_per_minute, a.gold_differential_per_minute, a.gold_differential_at_15, a.cs_differential_at_15, a.tower_differential_at_15, a.tower_ratio, a.first_tower, a.damage_per_minute, a.kills_per_game, a.deaths_per_game, a.kda, a.dragon_game, a.dragons_15, a.nashors_game, a.cs_per_minute, a.wards_per_minute, b.avg AS c_avg, b.gold_per_minute AS c_gold_per_minute, b.gold_differential_per_minute AS c_gold_differential_per_minute, b.gold_differential_at_15 AS c_gold_differential_at_15, b.cs_differential_at_15 AS c_cs_differential_at_15, b.tower_differential_at_15 AS c_tower_differential_at_15, b.tower_ratio AS c_tower_ratio, b.first_tower AS c_first_tower, b.damage_per_minute AS c_damage_per_minute, b.kills_per_game AS c_kills_per_game, b.deaths_per_game AS c_deaths_per_game, b.kda AS c_kda, b.dragon_game AS c_dragon_game, b.dragons_15 AS c_dragons_15, b.nashors_game AS c_nashors_game
FROM sides s LEFT JOIN prof a ON a.name = s.name LEFT JOIN prof b ON b.name = s.c_name
