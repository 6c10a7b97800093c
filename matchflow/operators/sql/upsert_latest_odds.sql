-- Latest captured odds per bookmaker, game and offer title.
WITH s AS (SELECT DISTINCT * FROM offer_snapshots),
g AS (SELECT bookmaker, game, game_title, min(captured_at) AS first_seen, count(DISTINCT snapshot_id) AS n_snapshots
      FROM s GROUP BY bookmaker, game, game_title),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY bookmaker, game, game_title ORDER BY captured_at DESC, snapshot_id DESC) AS rn
        FROM s) WHERE rn = 1)
SELECT l.bookmaker, l.game, l.game_title, l.snapshot_id, l.captured_at, l.team1, l.team2,
       (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(l.team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(l.team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS team_1_rate, (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(l.team_2_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.team_2_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(l.team_2_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.team_2_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS team_2_rate, l.datum, g.first_seen, g.n_snapshots
FROM l JOIN g USING (bookmaker, game, game_title)
