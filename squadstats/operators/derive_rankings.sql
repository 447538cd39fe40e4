-- Ranking copied into each team's first player record.
SELECT nationality AS teamName, arg_min(fifaRanking, row_ord) AS fifaRanking
FROM players
GROUP BY nationality
