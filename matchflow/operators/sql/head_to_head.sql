-- Games and team-1 wins per ordered pair of teams that met.
SELECT t1_id AS team_1_id, t2_id AS team_2_id,
       CAST(sum(CAST(t1_winner AS INTEGER)) AS BIGINT) AS wins_, count(*) AS games_,
       sum(CAST(t1_winner AS INTEGER)) / count(*) AS winrate_against_each_other
FROM (SELECT DISTINCT * FROM contests)
WHERE t1_id IS NOT NULL AND t2_id IS NOT NULL
GROUP BY t1_id, t2_id
