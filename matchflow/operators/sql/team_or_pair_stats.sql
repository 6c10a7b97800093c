-- Record of team 101 and of the ordered pair (101, 1046).
WITH c AS (SELECT DISTINCT * FROM contests),
sides AS (
  SELECT t1_id AS team_id, t1_winner AS is_winner FROM c WHERE t1_id IS NOT NULL
  UNION ALL
  SELECT t2_id, t2_winner FROM c WHERE t2_id IS NOT NULL),
wr AS (
  SELECT team_id, CAST(sum(CAST(is_winner AS INTEGER)) AS BIGINT) AS wins, count(*) AS games,
         sum(CAST(is_winner AS INTEGER)) / count(*) AS winrate
  FROM sides GROUP BY team_id),
pair AS (
  SELECT count(*) AS games_, CAST(sum(CAST(t1_winner AS INTEGER)) AS BIGINT) AS wins_
  FROM c WHERE t1_id = 101 AND t2_id = 1046)
SELECT team_id, wins, games, winrate,
       CAST(coalesce((SELECT games_ FROM pair), 0) AS BIGINT) AS pair_games,
       CAST((SELECT CASE WHEN games_ = 0 THEN 0 ELSE wins_ END FROM pair) AS BIGINT) AS pair_wins
FROM wr WHERE team_id = 101
