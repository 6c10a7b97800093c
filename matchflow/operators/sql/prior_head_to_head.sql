-- Each match's ordered-pair record over strictly earlier days.
WITH m AS (
  SELECT DISTINCT match_id, t1_id, t2_id, t1_winner, CAST(ended_at AS DATE) AS day
  FROM (SELECT DISTINCT * FROM contests) WHERE t1_id IS NOT NULL AND t2_id IS NOT NULL)
SELECT s.match_id, s.t1_id, s.t2_id,
       CAST((SELECT count(*) FROM m p WHERE p.t1_id = s.t1_id AND p.t2_id = s.t2_id AND p.day < s.day) AS BIGINT) AS prior_games,
       CAST((SELECT count(*) FROM m p WHERE p.t1_id = s.t1_id AND p.t2_id = s.t2_id AND p.day < s.day AND p.t1_winner) AS BIGINT) AS prior_wins,
       (SELECT count(*) FILTER (WHERE p.t1_winner) / nullif(count(*), 0) FROM m p
         WHERE p.t1_id = s.t1_id AND p.t2_id = s.t2_id AND p.day < s.day) AS prior_winrate
FROM m s
