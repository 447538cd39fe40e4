-- Each team's ranking: the first entry with exactly its name.
SELECT p.teamName, r.fifaRanking
FROM (SELECT DISTINCT nationality AS teamName FROM players) p
JOIN (SELECT teamName, arg_min(fifaRanking, rank_line) AS fifaRanking FROM team_rankings GROUP BY teamName) r
  ON r.teamName = p.teamName
