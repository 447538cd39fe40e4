-- Rows per exact nationality.
SELECT nationality AS teamName, count(*) AS player_rows
FROM players
GROUP BY nationality
