-- Each side's team record over strictly earlier days.
WITH c AS (SELECT DISTINCT * FROM contests),
sides AS (
  SELECT match_id, 1 AS side, t1_id AS team_id, t1_winner AS is_winner, CAST(ended_at AS DATE) AS day
  FROM c WHERE t1_id IS NOT NULL
  UNION ALL
  SELECT match_id, 2, t2_id, t2_winner, CAST(ended_at AS DATE) FROM c WHERE t2_id IS NOT NULL)
SELECT s.match_id, s.side, s.team_id,
       CAST((SELECT count(*) FROM sides p WHERE p.team_id = s.team_id AND p.day < s.day) AS BIGINT) AS prior_games,
       CAST((SELECT count(*) FROM sides p WHERE p.team_id = s.team_id AND p.day < s.day AND p.is_winner) AS BIGINT) AS prior_wins,
       (SELECT count(*) FILTER (WHERE p.is_winner) / nullif(count(*), 0) FROM sides p
         WHERE p.team_id = s.team_id AND p.day < s.day) AS prior_winrate
FROM sides s
