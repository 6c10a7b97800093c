-- The earliest contest between teams of the offered names within 72 hours, and its series' score.
WITH c AS (SELECT DISTINCT * FROM contests),
names AS (
  SELECT team_id, game, coalesce(a.canonical, ck) AS k
  FROM (SELECT DISTINCT team_id, game, lower(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(team_name, 'Team', ''), 'Clan', ''), 'Gaming', ''), 'Esports', ''), 'eSports', ''), 'team', ''), 'clan', ''), 'gaming', ''), 'esports', ''), '^\s+|\s+$', '', 'g')) AS ck FROM squads) LEFT JOIN name_aliases a ON a.alias = ck),
offered AS (
  SELECT team_name, coalesce(a.canonical, ck) AS k
  FROM (SELECT team_name, lower(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(team_name, 'Team', ''), 'Clan', ''), 'Gaming', ''), 'Esports', ''), 'eSports', ''), 'team', ''), 'clan', ''), 'gaming', ''), 'esports', ''), '^\s+|\s+$', '', 'g')) AS ck
        FROM (SELECT team1 AS team_name FROM settled_offers UNION SELECT team2 FROM settled_offers))
  LEFT JOIN name_aliases a ON a.alias = ck),
o AS (
  SELECT o.*, x.k AS k1, y.k AS k2 FROM (SELECT DISTINCT * FROM settled_offers) o
  JOIN offered x ON x.team_name = o.team1 JOIN offered y ON y.team_name = o.team2),
fits AS (
  SELECT o.offer_id, c.ended_at, c.match_id, c.series_link,
    CASE WHEN a.k = o.k1 AND b.k = o.k2 THEN c.t1_id ELSE c.t2_id END AS team1_id,
    CASE WHEN a.k = o.k1 AND b.k = o.k2 THEN c.t2_id ELSE c.t1_id END AS team2_id
  FROM o JOIN c ON c.game = o.game AND c.t1_id <> c.t2_id
    AND c.ended_at > o.captured_at AND c.ended_at <= o.captured_at + INTERVAL 72 HOUR
  JOIN names a ON a.team_id = c.t1_id AND a.game = c.game AND a.k <> ''
  JOIN names b ON b.team_id = c.t2_id AND b.game = c.game AND b.k <> ''
  WHERE (a.k = o.k1 AND b.k = o.k2) OR (a.k = o.k2 AND b.k = o.k1)),
f AS (SELECT * FROM fits QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY ended_at, match_id) = 1)
SELECT o.offer_id, f.series_link, f.team1_id, f.team2_id,
  CASE WHEN f.offer_id IS NOT NULL THEN (SELECT count(*) FROM c WHERE c.series_link = f.series_link
    AND ((c.t1_id = f.team1_id AND c.t1_winner) OR (c.t2_id = f.team1_id AND c.t2_winner))) END AS team1_wins,
  CASE WHEN f.offer_id IS NOT NULL THEN (SELECT count(*) FROM c WHERE c.series_link = f.series_link
    AND ((c.t1_id = f.team2_id AND c.t1_winner) OR (c.t2_id = f.team2_id AND c.t2_winner))) END AS team2_wins
FROM o LEFT JOIN f USING (offer_id)
