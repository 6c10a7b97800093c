-- Games, wins and win rate per team over all its match sides.
WITH c AS (SELECT DISTINCT * FROM contests),
sides AS (
  SELECT t1_id AS team_id, t1_winner AS is_winner FROM c WHERE t1_id IS NOT NULL
  UNION ALL
  SELECT t2_id, t2_winner FROM c WHERE t2_id IS NOT NULL)
SELECT team_id, CAST(sum(CAST(is_winner AS INTEGER)) AS BIGINT) AS wins,
       count(*) AS games,
       sum(CAST(is_winner AS INTEGER)) / count(*) AS winrate
FROM sides GROUP BY team_id
