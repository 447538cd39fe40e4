-- Records whose kit sponsor is not empty.
SELECT * FROM players WHERE nationalTeamKitSponsor <> ''
