-- Per team: the first greatest whole-number goal text and every record with
-- exactly that text (nobody when it is '0'), in record order.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(goalsScored, '[+-]?[0-9]+') THEN TRY_CAST(goalsScored AS INTEGER) END AS v
    FROM players
),
lead AS (
    SELECT nationality, first(goalsScored ORDER BY v DESC, row_ord) FILTER (WHERE v IS NOT NULL) AS goals
    FROM parsed GROUP BY nationality
)
SELECT l.nationality AS teamName, l.goals,
       coalesce(list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position,
                                 club := p.club, brandSponsorAndUsed := p.brandSponsorAndUsed,
                                 appearances := p.appearances) ORDER BY p.row_ord)
                FILTER (WHERE p.goalsScored = l.goals AND l.goals <> '0'), []) AS players
FROM lead l JOIN players p ON p.nationality = l.nationality
GROUP BY l.nationality, l.goals
