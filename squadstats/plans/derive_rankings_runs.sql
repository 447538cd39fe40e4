-- One row per run of consecutive records sharing a nationality.
SELECT row_ord AS run_start, nationality AS teamName, fifaRanking
FROM (
    SELECT row_ord, nationality, fifaRanking,
           lag(nationality) OVER (ORDER BY row_ord) AS previous
    FROM players
)
WHERE previous IS NULL OR previous <> nationality
