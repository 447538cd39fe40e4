-- Count metrics as 32-bit integers where the text is a whole number.
SELECT row_ord,
       CASE WHEN regexp_full_match(appearances, '[+-]?[0-9]+') THEN TRY_CAST(appearances AS INTEGER) END AS appearances_int,
       CASE WHEN regexp_full_match(goalsScored, '[+-]?[0-9]+') THEN TRY_CAST(goalsScored AS INTEGER) END AS goals_int,
       CASE WHEN regexp_full_match(assistsProvided, '[+-]?[0-9]+') THEN TRY_CAST(assistsProvided AS INTEGER) END AS assists_int
FROM players
