-- Teams without a ranking entry of exactly their name.
SELECT nationality AS teamName, count(*) AS player_rows
FROM players
WHERE nationality NOT IN (SELECT teamName FROM team_rankings)
GROUP BY nationality
