-- Every match a known team played, on either side, with that team's outcome.
WITH c AS (SELECT DISTINCT * FROM contests),
t AS (SELECT DISTINCT team_id FROM squads)
SELECT c.match_id, t.team_id, c.game, substr(c.ended_text, 1, 4) AS year,
       CASE WHEN t.team_id = c.t1_id THEN c.t1_winner ELSE c.t2_winner END AS is_winner
FROM c JOIN t ON t.team_id = c.t1_id OR t.team_id = c.t2_id
