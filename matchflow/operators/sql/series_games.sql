-- Per-team dota game results joined to matches the team played.
WITH c AS (SELECT DISTINCT * FROM contests),
sg AS (
  SELECT m.match_id, r.match_link, r.series_link, r.team_id, r.result
  FROM (SELECT DISTINCT * FROM series_results) r
  JOIN c m ON m.match_link = r.match_link AND (r.team_id = m.t1_id OR r.team_id = m.t2_id)),
so AS (
  SELECT series_link, team_id, min(match_link) AS min_series_match, count(*) AS games,
         count(*) FILTER (WHERE starts_with(result, 'W')) AS wins
  FROM sg GROUP BY series_link, team_id),
so2 AS (
  SELECT series_link, team_id, min_series_match, games, wins,
         CAST((2000 * wins + games) // (2 * games) AS DOUBLE) / 10.0 AS win_pct,
         CAST(CASE WHEN 2 * wins >= games THEN 1 ELSE 0 END AS INTEGER) AS match_won
  FROM so)
SELECT * FROM sg
