-- Offer titles split into match text, bookmaker id and the two team names.
WITH s AS (
  SELECT DISTINCT snapshot_id, game_title,
         CASE WHEN strpos(game_title, ' ') > 0 THEN regexp_extract(game_title, '(?s)^(.*) [^ ]*$', 1) ELSE game_title END AS title_text,
         CASE WHEN strpos(game_title, ' ') > 0 THEN regexp_extract(game_title, '(?s) ([^ ]*)$', 1) END AS title_id
  FROM offer_snapshots)
SELECT snapshot_id, title_text, title_id,
       CASE WHEN strpos(title_text, ' - ') > 0 THEN substr(title_text, 1, strpos(title_text, ' - ') - 1) END AS team_a,
       CASE WHEN strpos(title_text, ' - ') > 0 THEN substr(title_text, strpos(title_text, ' - ') + 3) END AS team_b
FROM s
