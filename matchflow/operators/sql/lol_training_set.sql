-- Labelled averaged LoL rows with the 32 features, missing as 0.
SELECT match_url, name, c_name, main_team_won, coalesce(CASE WHEN isnan(avg) THEN NULL ELSE avg END, 0.0) AS avg, coalesce(CASE WHEN isnan(gold_per_minute) THEN NULL ELSE gold_per_minute END, 0.0) AS gold_per_minute, coalesce(CASE WHEN isnan(gold_differential_per_minute) THEN NULL ELSE gold_differential_per_minute END, 0.0) AS gold_differential_per_minute, coalesce(CASE WHEN isnan(gold_differential_at_15) THEN NULL ELSE gold_differential_at_15 END, 0.0) AS gold_differential_at_15, coalesce(CASE WHEN isnan(cs_differential_at_15) THEN NULL ELSE cs_differential_at_15 END, 0.0) AS cs_differential_at_15, coalesce(CASE WHEN isnan(tower_differential_at_15) THEN NULL ELSE tower_differential_at_15 END, 0.0) AS tower_differential_at_15, coalesce(CASE WHEN isnan(tower_ratio) THEN NULL ELSE tower_ratio END, 0.0) AS tower_ratio, coalesce(CASE WHEN isnan(first_tower) THEN NULL ELSE first_tower END, 0.0) AS first_tower, coalesce(CASE WHEN isnan(damage_per_minute) THEN NULL ELSE damage_per_minute END, 0.0) AS damage_per_minute, coalesce(CASE WHEN isnan(kills_per_game) THEN NULL ELSE kills_per_game END, 0.0) AS kills_per_game, coalesce(CASE WHEN isnan(deaths_per_game) THEN NULL ELSE deaths_per_game END, 0.0) AS deaths_per_game, coalesce(CASE WHEN isnan(kda) THEN NULL ELSE kda END, 0.0) AS kda, coalesce(CASE WHEN isnan(dragon_game) THEN NULL ELSE dragon_game END, 0.0) AS dragon_game, coalesce(CASE WHEN isnan(dragons_15) THEN NULL ELSE dragons_15 END, 0.0) AS dragons_15, coalesce(CASE WHEN isnan(nashors_game) THEN NULL ELSE nashors_game END, 0.0) AS nashors_game, coalesce(CASE WHEN isnan(cs_per_minute) THEN NULL ELSE cs_per_minute END, 0.0) AS cs_per_minute, coalesce(CASE WHEN isnan(wards_per_minute) THEN NULL ELSE wards_per_minute END, 0.0) AS wards_per_minute, coalesce(CASE WHEN isnan(c_avg) THEN NULL ELSE c_avg END, 0.0) AS c_avg, coalesce(CASE WHEN isnan(c_gold_per_minute) THEN NULL ELSE c_gold_per_minute END, 0.0) AS c_gold_per_minute, coalesce(CASE WHEN isnan(c_gold_differential_per_minute) THEN NULL ELSE c_gold_differential_per_minute END, 0.0) AS c_gold_differential_per_minute, coalesce(CASE WHEN isnan(c_gold_differential_at_15) THEN NULL ELSE c_gold_differential_at_15 END, 0.0) AS c_gold_differential_at_15, coalesce(CASE WHEN isnan(c_cs_differential_at_15) THEN NULL ELSE c_cs_differential_at_15 END, 0.0) AS c_cs_differential_at_15, coalesce(CASE WHEN isnan(c_tower_differential_at_15) THEN NULL ELSE c_tower_differential_at_15 END, 0.0) AS c_tower_differential_at_15, coalesce(CASE WHEN isnan(c_tower_ratio) THEN NULL ELSE c_tower_ratio END, 0.0) AS c_tower_ratio, coalesce(CASE WHEN isnan(c_first_tower) THEN NULL ELSE c_first_tower END, 0.0) AS c_first_tower, coalesce(CASE WHEN isnan(c_damage_per_minute) THEN NULL ELSE c_damage_per_minute END, 0.0) AS c_damage_per_minute, coalesce(CASE WHEN isnan(c_kills_per_game) THEN NULL ELSE c_kills_per_game END, 0.0) AS c_kills_per_game, coalesce(CASE WHEN isnan(c_deaths_per_game) THEN NULL ELSE c_deaths_per_game END, 0.0) AS c_deaths_per_game, coalesce(CASE WHEN isnan(c_kda) THEN NULL ELSE c_kda END, 0.0) AS c_kda, coalesce(CASE WHEN isnan(c_dragon_game) THEN NULL ELSE c_dragon_game END, 0.0) AS c_dragon_game, coalesce(CASE WHEN isnan(c_dragons_15) THEN NULL ELSE c_dragons_15 END, 0.0) AS c_dragons_15, coalesce(CASE WHEN isnan(c_nashors_game) THEN NULL ELSE c_nashors_game END, 0.0) AS c_nashors_game
FROM (SELECT DISTINCT * FROM lol_averaged) WHERE main_team_won IS NOT NULL
