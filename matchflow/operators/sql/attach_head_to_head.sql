-- Enriched csgo matches with their ordered pair's head-to-head record.
WITH c AS (SELECT DISTINCT * FROM contests),
lines AS (
  SELECT DISTINCT l.* FROM player_lines l
  WHERE l.match_id IN (SELECT match_id FROM c WHERE game = 'csgo')),
stats AS (
  SELECT team_id, avg(kd_diff) AS kddiffs, avg(fk_diff) AS fkdiff,
         (sum(kills) + sum(assists)) / nullif(sum(deaths), 0) AS my_rate,
         sum(headshots) / nullif(sum(kills), 0) AS hs_rate,
         avg(coalesce(rating2, rating1)) AS page_rating
  FROM lines WHERE team_id IS NOT NULL GROUP BY team_id),
sides AS (
  SELECT t1_id AS team_id, t1_winner AS is_winner FROM c WHERE t1_id IS NOT NULL
  UNION ALL
  SELECT t2_id, t2_winner FROM c WHERE t2_id IS NOT NULL),
wr AS (
  SELECT team_id, CAST(sum(CAST(is_winner AS INTEGER)) AS BIGINT) AS wins, count(*) AS games,
         sum(CAST(is_winner AS INTEGER)) / count(*) AS winrate
  FROM sides GROUP BY team_id),
h2h AS (
  SELECT t1_id AS team_1_id, t2_id AS team_2_id,
         CAST(sum(CAST(t1_winner AS INTEGER)) AS BIGINT) AS wins_, count(*) AS games_,
         sum(CAST(t1_winner AS INTEGER)) / count(*) AS winrate_against_each_other
  FROM c WHERE t1_id IS NOT NULL AND t2_id IS NOT NULL GROUP BY t1_id, t2_id),
prof AS (SELECT s.*, w.wins, w.games, w.winrate FROM stats s JOIN wr w ON w.team_id = s.team_id),
enriched AS (
  SELECT m.match_id, m.t1_id AS team_1_id, m.t2_id AS team_2_id, m.t1_winner,
         a.kddiffs AS kddiffs_n, a.fkdiff AS fkdiff_n, a.my_rate AS my_rate_n, a.hs_rate AS hs_rate_n,
         a.page_rating AS page_rating_n, a.wins AS wins_n, a.games AS games_n, a.winrate AS winrate_n,
         b.kddiffs AS kddiffs_c, b.fkdiff AS fkdiff_c, b.my_rate AS my_rate_c, b.hs_rate AS hs_rate_c,
         b.page_rating AS page_rating_c, b.wins AS wins_c, b.games AS games_c, b.winrate AS winrate_c
  FROM c m JOIN prof a ON a.team_id = m.t1_id JOIN prof b ON b.team_id = m.t2_id
  WHERE m.game = 'csgo'),
with_h2h AS (
  SELECT e.*, h.wins_, h.games_, h.winrate_against_each_other
  FROM enriched e LEFT JOIN h2h h ON h.team_1_id = e.team_1_id AND h.team_2_id = e.team_2_id),
augmented AS (
  SELECT *, false AS cold FROM with_h2h
  UNION ALL
  SELECT *, CAST(NULL AS BIGINT) AS wins_, CAST(NULL AS BIGINT) AS games_,
         CAST(NULL AS DOUBLE) AS winrate_against_each_other, true AS cold FROM enriched)
SELECT * FROM with_h2h
