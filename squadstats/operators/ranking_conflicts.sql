-- Team names with two or more ranking entries.
SELECT teamName, count(*) AS entries, count(DISTINCT fifaRanking) AS distinct_rankings,
       arg_min(fifaRanking, rank_line) AS used_ranking
FROM team_rankings
GROUP BY teamName
HAVING count(*) >= 2
