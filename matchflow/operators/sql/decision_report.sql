-- The decisions as a text table with blank missing cells, ordered by offer.
WITH s AS (
  SELECT DISTINCT snapshot_id AS offer_id, game, team1, team2, datum AS date, (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS o,
         CAST((snapshot_id % 89) + 5 AS DOUBLE) / 100.0 AS p_win
  FROM offer_snapshots),
d AS (
  SELECT offer_id, game, team1, team2, date, CASE WHEN o > 0 THEN 'ok' ELSE 'bad_odds' END AS status,
         p_win, 1.0 - p_win AS p_lose, CASE WHEN o > 0 THEN 1.0 / o END AS implied_prob,
         CASE WHEN o > 0 THEN 1.0 / o - p_win END AS gap,
         CASE WHEN o > 0 THEN CASE WHEN abs(1.0 / o - p_win) > 0.2 THEN 'act' ELSE 'pass' END END AS decision
  FROM s)
SELECT offer_id, coalesce(team1, ' ') AS team1, coalesce(team2, ' ') AS team2, coalesce(date, ' ') AS date,
       coalesce(status, ' ') AS status, coalesce(CAST(CAST(round(p_win, 3) AS DECIMAL(38,3)) AS VARCHAR), ' ') AS p_win, coalesce(CAST(CAST(round(implied_prob, 3) AS DECIMAL(38,3)) AS VARCHAR), ' ') AS implied_prob, coalesce(CAST(CAST(round(gap, 3) AS DECIMAL(38,3)) AS VARCHAR), ' ') AS gap,
       coalesce(decision, ' ') AS decision
FROM d ORDER BY offer_id
