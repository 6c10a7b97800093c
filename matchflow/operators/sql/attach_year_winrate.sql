-- Each dota match-team total with its team's win rate and match count for the year.
WITH c AS (SELECT DISTINCT * FROM contests),
lines AS (
  SELECT l.*, c.game, substr(c.ended_text, 1, 4) AS year, c.match_link
  FROM (SELECT DISTINCT * FROM player_lines) l
  JOIN c ON c.match_id = l.match_id
  JOIN (SELECT DISTINCT * FROM squads) s ON s.team_id = l.team_id),
totals AS (
  SELECT match_id, team_id, any_value(year) AS year, any_value(match_link) AS match_link,
         CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(worth) AS BIGINT) AS worth, CAST(sum(last_hits) AS BIGINT) AS last_hits, CAST(sum(denies) AS BIGINT) AS denies, CAST(sum(gold_min) AS BIGINT) AS gold_min, CAST(sum(xp_min) AS BIGINT) AS xp_min, CAST(sum(dmg_heroes) AS BIGINT) AS dmg_heroes, CAST(sum(healing) AS BIGINT) AS healing, CAST(sum(dmg_buildings) AS BIGINT) AS dmg_buildings,
         count(*) AS n_lines
  FROM lines WHERE game = 'dota' GROUP BY match_id, team_id),
part AS (
  SELECT c.match_id, t.team_id, c.game, substr(c.ended_text, 1, 4) AS year,
         CASE WHEN t.team_id = c.t1_id THEN c.t1_winner ELSE c.t2_winner END AS is_winner
  FROM c JOIN (SELECT DISTINCT team_id FROM squads) t ON t.team_id = c.t1_id OR t.team_id = c.t2_id),
tyw AS (
  SELECT team_id, year,
         CASE WHEN count(is_winner) > 0
              THEN CAST((200 * count(*) FILTER (WHERE is_winner) + count(is_winner)) // (2 * count(is_winner)) AS DOUBLE)
         END AS winrate,
         count(*) AS match_count
  FROM part WHERE game = 'dota' GROUP BY team_id, year),
profile AS (
  SELECT t.team_id, t.year AS year_of_game,
         avg(t.kills) AS kills, avg(t.deaths) AS deaths, avg(t.assists) AS assists, avg(t.worth) AS worth, avg(t.last_hits) AS last_hits, avg(t.denies) AS denies, avg(t.gold_min) AS gold_min, avg(t.xp_min) AS xp_min, avg(t.dmg_heroes) AS dmg_heroes, avg(t.healing) AS healing, avg(t.dmg_buildings) AS dmg_buildings,
         any_value(w.winrate) AS winrate, any_value(w.match_count) AS match_count
  FROM totals t JOIN tyw w ON w.team_id = t.team_id AND w.year = t.year
  GROUP BY t.team_id, t.year),
tvc AS (
  SELECT m.match_id, m.t1_id, m.t2_id, m.t1_winner, substr(m.ended_text, 1, 4) AS game_year,
         a.kills, a.deaths, a.assists, a.worth, a.last_hits, a.denies, a.gold_min, a.xp_min, a.dmg_heroes, a.healing, a.dmg_buildings, a.winrate,
         b.kills AS c_kills, b.deaths AS c_deaths, b.assists AS c_assists, b.worth AS c_worth, b.last_hits AS c_last_hits, b.denies AS c_denies, b.gold_min AS c_gold_min, b.xp_min AS c_xp_min, b.dmg_heroes AS c_dmg_heroes, b.healing AS c_healing, b.dmg_buildings AS c_dmg_buildings, b.winrate AS c_winrate
  FROM c m
  JOIN profile a ON a.team_id = m.t1_id AND a.year_of_game = substr(m.ended_text, 1, 4)
  JOIN profile b ON b.team_id = m.t2_id AND b.year_of_game = substr(m.ended_text, 1, 4)
  WHERE m.game = 'dota')
SELECT t.match_id, t.team_id, t.year, t.kills, t.deaths, t.assists, t.worth, t.last_hits, t.denies, t.gold_min, t.xp_min, t.dmg_heroes, t.healing, t.dmg_buildings, w.winrate, w.match_count FROM totals t JOIN tyw w ON w.team_id = t.team_id AND w.year = t.year
