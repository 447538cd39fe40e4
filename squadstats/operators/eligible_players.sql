-- Records kept by the batch job's row checks.
SELECT * FROM players WHERE nationalTeamKitSponsor <> '' AND position <> ''
