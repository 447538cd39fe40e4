-- First record per team whose save percentage is not the missing marker.
SELECT nationality AS teamName,
       arg_min(playerName, row_ord) AS playerName,
       arg_min(appearances, row_ord) AS appearances,
       arg_min(savePercentage, row_ord) AS savePercentage,
       arg_min(cleanSheets, row_ord) AS cleanSheets,
       arg_min(club, row_ord) AS club
FROM players
WHERE savePercentage <> '-'
GROUP BY nationality
