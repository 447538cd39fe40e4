-- Sum of whole-number goal texts per exact nationality.
SELECT nationality AS teamName,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(goalsScored, '[+-]?[0-9]+')
                              THEN TRY_CAST(goalsScored AS INTEGER) END), 0) AS INTEGER) AS teamTotalGoals
FROM players
GROUP BY nationality
