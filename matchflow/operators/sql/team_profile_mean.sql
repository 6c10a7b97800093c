-- Mean averaged LoL features per team name.
WITH prof AS (SELECT name, avg(avg) AS avg, avg(gold_per_minute) AS gold_per_minute, avg(gold_differential_per_minute) AS gold_differential_per_minute, avg(gold_differential_at_15) AS gold_differential_at_15, avg(cs_differential_at_15) AS cs_differential_at_15, avg(tower_differential_at_15) AS tower_differential_at_15, avg(tower_ratio) AS tower_ratio, avg(first_tower) AS first_tower, avg(damage_per_minute) AS damage_per_minute, avg(kills_per_game) AS kills_per_game, avg(deaths_per_game) AS deaths_per_game, avg(kda) AS kda, avg(dragon_game) AS dragon_game, avg(dragons_15) AS dragons_15, avg(nashors_game) AS nashors_game, avg(cs_per_minute) AS cs_per_minute, avg(wards_per_minute) AS wards_per_minute FROM (SELECT DISTINCT * FROM lol_averaged) WHERE name IS NOT NULL GROUP BY name)
SELECT * FROM prof
