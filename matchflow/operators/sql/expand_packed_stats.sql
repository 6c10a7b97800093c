-- LoL win-loss records and value-with-percent texts unpacked into numbers.
SELECT match_url, team_id,
       CAST((CASE WHEN len(regexp_extract_all(win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(win_to_lose, '([0-9]+)', 1)[1] AS BIGINT) END) AS DOUBLE) / nullif((CASE WHEN len(regexp_extract_all(win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(win_to_lose, '([0-9]+)', 1)[1] AS BIGINT) END) + (CASE WHEN len(regexp_extract_all(win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(win_to_lose, '([0-9]+)', 1)[2] AS BIGINT) END), 0) AS win_rate,
       (CASE WHEN len(regexp_extract_all(win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(win_to_lose, '([0-9]+)', 1)[1] AS BIGINT) END) + (CASE WHEN len(regexp_extract_all(win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(win_to_lose, '([0-9]+)', 1)[2] AS BIGINT) END) AS n_games,
       TRY_CAST(nullif(regexp_extract(dragon_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE) AS dragon_game_value,
       TRY_CAST(nullif(regexp_extract(dragon_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 2), '') AS DOUBLE) AS dragon_game_pct,
       TRY_CAST(nullif(regexp_extract(herald_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE) AS herald_game_value,
       TRY_CAST(nullif(regexp_extract(herald_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 2), '') AS DOUBLE) AS herald_game_pct,
       TRY_CAST(nullif(regexp_extract(nashors_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE) AS nashors_game_value,
       TRY_CAST(nullif(regexp_extract(nashors_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 2), '') AS DOUBLE) AS nashors_game_pct,
       CAST((CASE WHEN len(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)[1] AS BIGINT) END) AS DOUBLE) / nullif((CASE WHEN len(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)[1] AS BIGINT) END) + (CASE WHEN len(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)[2] AS BIGINT) END), 0) AS c_win_rate,
       (CASE WHEN len(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)[1] AS BIGINT) END) + (CASE WHEN len(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)) = 2 THEN TRY_CAST(regexp_extract_all(c_win_to_lose, '([0-9]+)', 1)[2] AS BIGINT) END) AS c_n_games,
       TRY_CAST(nullif(regexp_extract(c_dragon_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE) AS c_dragon_game_value,
       TRY_CAST(nullif(regexp_extract(c_dragon_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 2), '') AS DOUBLE) AS c_dragon_game_pct,
       TRY_CAST(nullif(regexp_extract(c_herald_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE) AS c_herald_game_value,
       TRY_CAST(nullif(regexp_extract(c_herald_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 2), '') AS DOUBLE) AS c_herald_game_pct,
       TRY_CAST(nullif(regexp_extract(c_nashors_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 1), '') AS DOUBLE) AS c_nashors_game_value,
       TRY_CAST(nullif(regexp_extract(c_nashors_game, '(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)', 2), '') AS DOUBLE) AS c_nashors_game_pct
FROM (SELECT DISTINCT * FROM lol_matchups)
