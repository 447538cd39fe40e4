"""DataFrame operators: row checks, typed metrics, team aggregates, leaderboards,
ranking lookups, positions and data-quality reports."""
