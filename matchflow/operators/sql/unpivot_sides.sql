-- One row per match side with a known team and that side's own outcome flag.
WITH c AS (SELECT DISTINCT * FROM contests)
SELECT match_id, 1 AS side, t1_id AS team_id, t1_winner AS is_winner FROM c WHERE t1_id IS NOT NULL
UNION ALL
SELECT match_id, 2 AS side, t2_id AS team_id, t2_winner AS is_winner FROM c WHERE t2_id IS NOT NULL
