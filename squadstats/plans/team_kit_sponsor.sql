-- Kit sponsor of each team's first record.
SELECT nationality AS teamName, arg_min(nationalTeamKitSponsor, row_ord) AS nationalTeamKitSponsor
FROM players
GROUP BY nationality
