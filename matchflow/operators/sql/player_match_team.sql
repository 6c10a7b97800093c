-- Distinct player lines with their match's game and year and their team's name.
SELECT l.match_id, l.team_id, s.team_name, c.game, substr(c.ended_text, 1, 4) AS year,
       l.player, l.kills, l.deaths, l.assists
FROM (SELECT DISTINCT * FROM player_lines) l
JOIN (SELECT DISTINCT * FROM contests) c ON c.match_id = l.match_id
JOIN (SELECT DISTINCT * FROM squads) s ON s.team_id = l.team_id
