-- Captured odds text read as numbers, unreadable values null.
SELECT DISTINCT snapshot_id, (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_1_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS team_1_rate, (CASE WHEN isfinite((CASE WHEN regexp_full_match(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(team_2_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS team_2_rate
FROM offer_snapshots
