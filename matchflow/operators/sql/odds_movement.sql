-- Opening, closing, range and number of changes of team-1 odds per offer title.
WITH s AS (SELECT DISTINCT * FROM offer_snapshots),
r AS (SELECT bookmaker, game, game_title, snapshot_id, captured_at, (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS rate FROM s),
q AS (SELECT *, lag(rate) OVER (PARTITION BY bookmaker, game, game_title ORDER BY captured_at, snapshot_id) AS prev
      FROM r WHERE rate > 0),
a AS (SELECT bookmaker, game, game_title,
             first(rate ORDER BY captured_at ASC, snapshot_id DESC) AS opening_rate,
             first(rate ORDER BY captured_at DESC, snapshot_id DESC) AS closing_rate,
             min(rate) AS min_rate, max(rate) AS max_rate,
             count(*) FILTER (WHERE prev IS NOT NULL AND prev <> rate) AS n_changes
      FROM q GROUP BY bookmaker, game, game_title),
t AS (SELECT DISTINCT bookmaker, game, game_title FROM s)
SELECT t.bookmaker, t.game, t.game_title, a.opening_rate, a.closing_rate, a.min_rate, a.max_rate,
       CAST(coalesce(a.n_changes, 0) AS BIGINT) AS n_changes
FROM t LEFT JOIN a USING (bookmaker, game, game_title)
