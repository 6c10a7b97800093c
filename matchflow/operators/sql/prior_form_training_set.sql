WITH versions AS (SELECT DISTINCT * FROM contests),
c AS (
  SELECT *, CAST(ended_at AS DATE) AS day FROM versions
  WHERE game IN ('csgo', 'dota', 'lol') AND regexp_matches(ended_text, '^[0-9]{4}')
    AND (t1_winner IS NULL OR t2_winner IS NULL OR t1_winner <> t2_winner)
    AND match_id IN (SELECT match_id FROM versions GROUP BY match_id HAVING count(*) = 1)),
sides AS (
  SELECT t1_id AS team, day, t1_winner AS won FROM c WHERE t1_id IS NOT NULL
  UNION ALL SELECT t2_id, day, t2_winner FROM c WHERE t2_id IS NOT NULL),
days AS (SELECT DISTINCT team, day FROM sides),
record AS (
  SELECT d.team, d.day, count(*) AS games, count(*) FILTER (WHERE won) AS wins
  FROM days d JOIN sides s ON s.team = d.team AND s.day < d.day GROUP BY ALL),
lines AS (
  SELECT l.*, c.day FROM (SELECT DISTINCT * FROM player_lines) l JOIN c USING (match_id)
  WHERE c.game = 'csgo' AND team_id IS NOT NULL),
stats AS (
  SELECT d.team, d.day, avg(kd_diff) AS kddiffs, avg(fk_diff) AS fkdiff,
    (sum(kills) + sum(assists)) / nullif(sum(deaths), 0)::DOUBLE AS my_rate,
    sum(headshots) / nullif(sum(kills), 0)::DOUBLE AS hs_rate,
    avg(coalesce(rating2, rating1)) AS page_rating
  FROM days d JOIN lines l ON l.team_id = d.team AND l.day < d.day GROUP BY ALL),
profile AS (SELECT * FROM record JOIN stats USING (team, day)),
met AS (
  SELECT a.match_id, count(b.match_id) AS games, count(*) FILTER (WHERE b.t1_winner) AS wins
  FROM c a LEFT JOIN c b ON a.t1_id = b.t1_id AND a.t2_id = b.t2_id AND b.day < a.day GROUP BY ALL)
SELECT c.match_id, c.t1_winner,
  coalesce(n.kddiffs, 0) AS kddiffs_n, coalesce(n.fkdiff, 0) AS fkdiff_n, coalesce(n.my_rate, 0) AS my_rate_n,
  coalesce(n.hs_rate, 0) AS hs_rate_n, coalesce(n.page_rating, 0) AS page_rating_n,
  n.wins AS wins_n, n.games AS games_n, n.wins / n.games::DOUBLE AS winrate_n,
  coalesce(o.kddiffs, 0) AS kddiffs_c, coalesce(o.fkdiff, 0) AS fkdiff_c, coalesce(o.my_rate, 0) AS my_rate_c,
  coalesce(o.hs_rate, 0) AS hs_rate_c, coalesce(o.page_rating, 0) AS page_rating_c,
  o.wins AS wins_c, o.games AS games_c, o.wins / o.games::DOUBLE AS winrate_c,
  met.wins AS wins_, met.games AS games_,
  coalesce(met.wins / nullif(met.games, 0)::DOUBLE, 0) AS winrate_against_each_other
FROM c JOIN profile n ON n.team = c.t1_id AND n.day = c.day
JOIN profile o ON o.team = c.t2_id AND o.day = c.day JOIN met USING (match_id)
WHERE c.game = 'csgo' AND c.t1_winner IS NOT NULL
