-- First entry per exact team name.
SELECT teamName, arg_min(fifaRanking, rank_line) AS fifaRanking
FROM team_rankings
GROUP BY teamName
