-- The players in the first ten places of each metric over all teams.
WITH m AS (
    UNPIVOT (SELECT nationality, playerName, playerDob, goalsScored, assistsProvided, appearances,
                    dribblesPerNinety, interceptionsPerNinety, tacklesPerNinety, totalDuelsWonPerNinety FROM players)
    ON goalsScored, assistsProvided, appearances,
       dribblesPerNinety, interceptionsPerNinety, tacklesPerNinety, totalDuelsWonPerNinety
    INTO NAME metric VALUE t
), parsed AS (
    SELECT *, CASE WHEN metric IN ('goalsScored', 'assistsProvided', 'appearances')
                   THEN CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER)::DOUBLE END
                   WHEN regexp_full_match(trim(t, chr(32) || chr(9) || chr(10) || chr(13)),
                                          '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                   THEN TRY_CAST(trim(t, chr(32) || chr(9) || chr(10) || chr(13)) AS FLOAT)::VARCHAR::DOUBLE END AS v
    FROM m
), best AS (
    SELECT metric, nationality, playerName, playerDob, max(v) AS value
    FROM parsed
    WHERE v IS NOT NULL AND (v > 0 OR metric NOT IN ('goalsScored', 'assistsProvided'))
    GROUP BY ALL
)
SELECT metric, rank() OVER (PARTITION BY metric ORDER BY value DESC) AS place,
       nationality AS teamName, playerName, playerDob, value
FROM best
QUALIFY place <= 10
