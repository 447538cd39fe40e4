-- Team statistics record per exact nationality, for DuckDB over the views
-- players and team_rankings. Whole-number text: optional sign and ASCII digits
-- in 32-bit range. Decimal text: the float grammar after trimming U+0000-U+0020.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(goalsScored, '[+-]?[0-9]+') THEN TRY_CAST(goalsScored AS INTEGER) END AS goals_v,
        CASE WHEN regexp_full_match(assistsProvided, '[+-]?[0-9]+') THEN TRY_CAST(assistsProvided AS INTEGER) END AS assists_v,
        CASE WHEN regexp_full_match(appearances, '[+-]?[0-9]+') THEN TRY_CAST(appearances AS INTEGER) END AS appearances_v,
        CASE WHEN regexp_full_match(trim(dribblesPerNinety, chr(32) || chr(9) || chr(10) || chr(13)), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
             THEN TRY_CAST(trim(dribblesPerNinety, chr(32) || chr(9) || chr(10) || chr(13)) AS FLOAT) END AS dribbles_v,
        CASE WHEN regexp_full_match(trim(interceptionsPerNinety, chr(32) || chr(9) || chr(10) || chr(13)), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
             THEN TRY_CAST(trim(interceptionsPerNinety, chr(32) || chr(9) || chr(10) || chr(13)) AS FLOAT) END AS interceptions_v,
        CASE WHEN regexp_full_match(trim(tacklesPerNinety, chr(32) || chr(9) || chr(10) || chr(13)), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
             THEN TRY_CAST(trim(tacklesPerNinety, chr(32) || chr(9) || chr(10) || chr(13)) AS FLOAT) END AS tackles_v,
        CASE WHEN regexp_full_match(trim(totalDuelsWonPerNinety, chr(32) || chr(9) || chr(10) || chr(13)), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
             THEN TRY_CAST(trim(totalDuelsWonPerNinety, chr(32) || chr(9) || chr(10) || chr(13)) AS FLOAT) END AS duels_v
    FROM players
),
leaders AS (
    SELECT nationality,
        CAST(coalesce(sum(goals_v), 0) AS INTEGER) AS total_goals,
        first(nationalTeamKitSponsor ORDER BY row_ord) AS sponsor,
        first(struct_pack(playerName := playerName, appearances := appearances, savePercentage := savePercentage,
                          cleanSheets := cleanSheets, club := club) ORDER BY row_ord)
            FILTER (WHERE savePercentage <> '-') AS keeper,
        first(goalsScored ORDER BY goals_v DESC, row_ord) FILTER (WHERE goals_v IS NOT NULL) AS goals_lead,
        first(assistsProvided ORDER BY assists_v DESC, row_ord) FILTER (WHERE assists_v IS NOT NULL) AS assists_lead,
        first(dribblesPerNinety ORDER BY dribbles_v DESC, row_ord) FILTER (WHERE dribbles_v IS NOT NULL) AS dribbles_lead,
        first(appearances ORDER BY appearances_v DESC, row_ord) FILTER (WHERE appearances_v IS NOT NULL) AS appearances_lead,
        first(totalDuelsWonPerNinety ORDER BY duels_v DESC, row_ord) FILTER (WHERE duels_v IS NOT NULL) AS duels_lead,
        first(interceptionsPerNinety ORDER BY interceptions_v DESC, row_ord) FILTER (WHERE interceptions_v IS NOT NULL) AS interceptions_lead,
        first(tacklesPerNinety ORDER BY tackles_v DESC, row_ord) FILTER (WHERE tackles_v IS NOT NULL) AS tackles_lead
    FROM parsed
    GROUP BY nationality
),
lists AS (
    SELECT l.nationality,
        list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position, club := p.club,
                         brandSponsorAndUsed := p.brandSponsorAndUsed, appearances := p.appearances) ORDER BY p.row_ord)
            FILTER (WHERE p.goalsScored = l.goals_lead AND l.goals_lead <> '0') AS goals_list,
        list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position, club := p.club,
                         brandSponsorAndUsed := p.brandSponsorAndUsed, appearances := p.appearances) ORDER BY p.row_ord)
            FILTER (WHERE p.assistsProvided = l.assists_lead AND l.assists_lead <> '0') AS assists_list,
        list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position, club := p.club,
                         brandSponsorAndUsed := p.brandSponsorAndUsed, appearances := p.appearances) ORDER BY p.row_ord)
            FILTER (WHERE p.dribblesPerNinety = l.dribbles_lead) AS dribbles_list,
        list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position, club := p.club,
                         brandSponsorAndUsed := p.brandSponsorAndUsed, appearances := p.appearances) ORDER BY p.row_ord)
            FILTER (WHERE p.appearances = l.appearances_lead) AS appearances_list,
        list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position, club := p.club,
                         brandSponsorAndUsed := p.brandSponsorAndUsed, appearances := p.appearances) ORDER BY p.row_ord)
            FILTER (WHERE p.totalDuelsWonPerNinety = l.duels_lead) AS duels_list,
        list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position, club := p.club,
                         brandSponsorAndUsed := p.brandSponsorAndUsed, appearances := p.appearances) ORDER BY p.row_ord)
            FILTER (WHERE p.interceptionsPerNinety = l.interceptions_lead) AS interceptions_list,
        list(struct_pack(playerName := p.playerName, playerDob := p.playerDob, position := p.position, club := p.club,
                         brandSponsorAndUsed := p.brandSponsorAndUsed, appearances := p.appearances) ORDER BY p.row_ord)
            FILTER (WHERE p.tacklesPerNinety = l.tackles_lead) AS tackles_list
    FROM leaders l JOIN players p ON p.nationality = l.nationality
    GROUP BY l.nationality
),
lookup AS (
    SELECT teamName, first(fifaRanking ORDER BY rank_line) AS fifaRanking
    FROM team_rankings GROUP BY teamName
)
SELECT l.nationality AS teamName,
    l.total_goals AS teamTotalGoals,
    k.fifaRanking AS fifaRanking,
    l.sponsor AS nationalTeamKitSponsor,
    struct_pack(players := coalesce(s.goals_list, []), goals := l.goals_lead) AS topScorers,
    struct_pack(players := coalesce(s.assists_list, []), goalAssists := l.assists_lead) AS bestPassers,
    struct_pack(players := coalesce(s.dribbles_list, []), dribbles := l.dribbles_lead) AS bestDribblers,
    l.keeper AS goalKeeper,
    struct_pack(players := coalesce(s.appearances_list, []), appearances := l.appearances_lead) AS playersMostAppearances,
    struct_pack(players := coalesce(s.duels_list, []), duels := l.duels_lead) AS playersMostDuelsWon,
    struct_pack(players := coalesce(s.interceptions_list, []), interceptions := l.interceptions_lead) AS playersMostInterception,
    struct_pack(players := coalesce(s.tackles_list, []), successfulTackles := l.tackles_lead) AS playersMostSuccessfulTackles
FROM leaders l
JOIN lists s ON s.nationality = l.nationality
LEFT JOIN lookup k ON k.teamName = l.nationality
