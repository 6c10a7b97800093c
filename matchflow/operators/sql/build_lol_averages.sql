-- Averages of both teams over their games of strictly earlier days.
WITH r AS (
  SELECT m.*, CAST(c.ended_at AS DATE) AS day
  FROM (SELECT DISTINCT * FROM lol_matchups) m JOIN (SELECT DISTINCT match_id, ended_at FROM contests) c
  ON c.match_id = TRY_CAST(regexp_extract(m.match_url, '/([0-9]+)$', 1) AS BIGINT)),
days AS (SELECT team_id AS team, day FROM r UNION SELECT c_team_id, day FROM r),
f AS (
  SELECT d.team, d.day AS on_day,
    avg(e.main_team_won::INT) AS avg,
    avg(gold_per_minute) AS gold_per_minute,
    avg(gold_differential_per_minute) AS gold_differential_per_minute,
    avg(gold_differential_at_15) AS gold_differential_at_15,
    avg(cs_differential_at_15) AS cs_differential_at_15,
    avg(tower_differential_at_15) AS tower_differential_at_15,
    avg(tower_ratio) AS tower_ratio,
    avg(first_tower) AS first_tower,
    avg(damage_per_minute) AS damage_per_minute,
    avg(kills_per_game) AS kills_per_game,
    avg(deaths_per_game) AS deaths_per_game,
    avg(kda) AS kda,
    avg(TRY_CAST(nullif(regexp_extract(dragon_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE)) AS dragon_game,
    avg(dragons_15) AS dragons_15,
    avg(TRY_CAST(nullif(regexp_extract(nashors_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE)) AS nashors_game,
    avg(cs_per_minute) AS cs_per_minute,
    avg(wards_per_minute) AS wards_per_minute
  FROM days d JOIN r e ON e.team_id = d.team AND e.day < d.day GROUP BY ALL)
SELECT r.match_url, r.team_id, r.c_team_id, r.name, r.c_name, r.main_team_won,
  n.avg, n.gold_per_minute, n.gold_differential_per_minute, n.gold_differential_at_15, n.cs_differential_at_15, n.tower_differential_at_15, n.tower_ratio, n.first_tower, n.damage_per_minute, n.kills_per_game, n.deaths_per_game, n.kda, n.dragon_game, n.dragons_15, n.nashors_game, n.cs_per_minute, n.wards_per_minute,
  o.avg AS c_avg, o.gold_per_minute AS c_gold_per_minute, o.gold_differential_per_minute AS c_gold_differential_per_minute, o.gold_differential_at_15 AS c_gold_differential_at_15, o.cs_differential_at_15 AS c_cs_differential_at_15, o.tower_differential_at_15 AS c_tower_differential_at_15, o.tower_ratio AS c_tower_ratio, o.first_tower AS c_first_tower, o.damage_per_minute AS c_damage_per_minute, o.kills_per_game AS c_kills_per_game, o.deaths_per_game AS c_deaths_per_game, o.kda AS c_kda, o.dragon_game AS c_dragon_game, o.dragons_15 AS c_dragons_15, o.nashors_game AS c_nashors_game
FROM r LEFT JOIN f n ON n.team = r.team_id AND n.on_day = r.day LEFT JOIN f o ON o.team = r.c_team_id AND o.on_day = r.day
