-- Offers on decided contests with what was loaded about both teams before the capture.
WITH c AS (SELECT DISTINCT * FROM contests),
sides AS (
  SELECT match_id, loaded_at, t1_id AS team, t1_winner AS won FROM c
  UNION ALL SELECT match_id, loaded_at, t2_id, t2_winner FROM c),
o AS (
  SELECT o.*, c.t1_id, c.t2_id, c.t1_winner
  FROM (SELECT DISTINCT * FROM settled_offers) o JOIN c USING (match_id)
  WHERE c.t2_id IS NOT NULL AND c.t1_winner IS NOT NULL),
n AS (
  SELECT offer_id, count(s.team) AS games, count(*) FILTER (WHERE s.won) AS wins FROM o LEFT JOIN sides s
  ON s.team = o.t1_id AND s.match_id <> o.match_id AND s.loaded_at < o.captured_at GROUP BY ALL),
r AS (
  SELECT offer_id, count(s.team) AS games, count(*) FILTER (WHERE s.won) AS wins FROM o LEFT JOIN sides s
  ON s.team = o.t2_id AND s.match_id <> o.match_id AND s.loaded_at < o.captured_at GROUP BY ALL),
p AS (
  SELECT offer_id, count(c.match_id) AS games, count(*) FILTER (WHERE c.t1_winner) AS wins FROM o LEFT JOIN c
  ON c.t1_id = o.t1_id AND c.t2_id = o.t2_id AND c.match_id <> o.match_id AND c.loaded_at < o.captured_at
  GROUP BY ALL),
rates AS (SELECT offer_id, (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS r1, (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS r2 FROM o)
SELECT o.offer_id, o.game, o.match_id, o.captured_at, o.t1_winner, n.wins AS wins_n, n.games AS games_n,
  r.wins AS wins_c, r.games AS games_c, p.wins AS wins_, p.games AS games_,
  CASE WHEN r1 > 0 THEN 1 / r1 END AS implied_n, CASE WHEN r2 > 0 THEN 1 / r2 END AS implied_c
FROM o JOIN n USING (offer_id) JOIN r USING (offer_id) JOIN p USING (offer_id) JOIN rates USING (offer_id)
