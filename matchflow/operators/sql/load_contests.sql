-- Clean contests: valid, distinct, one row per match, with the year.
WITH c AS (
  SELECT match_id, game, series_link, match_link, t1_id, t2_id, t1_winner, t2_winner, best_of,
         ended_text, ended_at, loaded_at
  FROM (SELECT *, count(*) OVER (PARTITION BY match_id) AS n_versions FROM (SELECT DISTINCT * FROM contests))
  WHERE n_versions = 1 AND game IN ('csgo', 'dota', 'lol')
    AND coalesce(regexp_matches(ended_text, '^[0-9]{4}'), false)
    AND NOT coalesce(t1_winner IS NOT NULL AND t2_winner IS NOT NULL AND t1_winner = t2_winner, false))
SELECT *, substr(ended_text, 1, 4) AS year FROM c
