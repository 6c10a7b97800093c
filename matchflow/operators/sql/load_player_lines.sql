-- Distinct player lines of matches present in contests.
SELECT DISTINCT * FROM player_lines WHERE match_id IN (SELECT match_id FROM contests)
