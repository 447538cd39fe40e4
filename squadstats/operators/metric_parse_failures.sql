-- Per team and metric: rows, unparsed texts and missing markers.
WITH m AS (
    SELECT nationality, 'goalsScored' AS metric, goalsScored AS t, 'int' AS kind FROM players
    UNION ALL SELECT nationality, 'assistsProvided', assistsProvided, 'int' FROM players
    UNION ALL SELECT nationality, 'appearances', appearances, 'int' FROM players
    UNION ALL SELECT nationality, 'dribblesPerNinety', dribblesPerNinety, 'float' FROM players
    UNION ALL SELECT nationality, 'interceptionsPerNinety', interceptionsPerNinety, 'float' FROM players
    UNION ALL SELECT nationality, 'tacklesPerNinety', tacklesPerNinety, 'float' FROM players
    UNION ALL SELECT nationality, 'totalDuelsWonPerNinety', totalDuelsWonPerNinety, 'float' FROM players
)
SELECT nationality AS teamName, metric, count(*) AS row_count,
       count(*) FILTER (WHERE CASE WHEN kind = 'int'
                                   THEN NOT (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
                                   ELSE NOT (regexp_full_match(trim(t, chr(32) || chr(9) || chr(10) || chr(13)),
                                              '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
                                             AND TRY_CAST(trim(t, chr(32) || chr(9) || chr(10) || chr(13)) AS FLOAT) IS NOT NULL)
                              END) AS unparsed,
       count(*) FILTER (WHERE t = '-') AS dash
FROM m
GROUP BY nationality, metric
