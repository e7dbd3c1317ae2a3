"""DuckDB text of the shared expressions, used by the reference SQL of each query.

Each function returns SQL that computes, in DuckDB, what the Spark expression
of the same name in :mod:`matchform.functions.expressions` computes.
"""

from __future__ import annotations

from matchform.functions.expressions import DAY_FIRST_PATTERN, WHITE_SPACE_CLASS


def strip_outer_space(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def day_first_date(x: str) -> str:
    t = strip_outer_space(x)
    year = (
        f"(CASE WHEN length(split_part({t}, '/', 3)) = 2 "
        f"THEN 2000 + CAST(split_part({t}, '/', 3) AS INT) "
        f"ELSE CAST(split_part({t}, '/', 3) AS INT) END)"
    )
    iso = (
        f"lpad(CAST({year} AS VARCHAR), 4, '0') || '-' || lpad(split_part({t}, '/', 2), 2, '0')"
        f" || '-' || lpad(split_part({t}, '/', 1), 2, '0')"
    )
    return f"(CASE WHEN regexp_matches({t}, '{DAY_FIRST_PATTERN}') THEN TRY_CAST({iso} AS DATE) END)"


def match_points(r: str, side: str) -> str:
    return f"(CASE WHEN {r} = '{side}' THEN 3 WHEN {r} = 'D' THEN 1 ELSE 0 END)"


def result_flag(r: str, value: str) -> str:
    return f"(CASE WHEN {r} = '{value}' THEN 1 ELSE 0 END)"


def inverse_odds(o: str) -> str:
    return f"(CASE WHEN {o} <> 0 THEN 1.0 / CAST({o} AS DOUBLE) END)"


def encode_result(r: str) -> str:
    return f"(CASE WHEN {r} = 'H' THEN 0.0 WHEN {r} = 'D' THEN 1.0 WHEN {r} = 'A' THEN 2.0 END)::DOUBLE"


# The current version of every match: the row with the greatest loaded_at.
LATEST_RESULTS_CTE = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) AS rn
    FROM match_results) WHERE rn = 1
)"""

# Ratings with trimmed names, keeping only team-seasons that occur once.
CLEAN_RATINGS_CTE = f"""trimmed_ratings AS (
  SELECT Season, {strip_outer_space('Team')} AS Team, Overall, Attack, Midfield, Defense
  FROM team_ratings WHERE Team IS NOT NULL
), rating_keys AS (
  SELECT Season, Team, count(*) AS n FROM trimmed_ratings GROUP BY Season, Team
), clean_ratings AS (
  SELECT r.* FROM trimmed_ratings r JOIN rating_keys k USING (Season, Team) WHERE k.n = 1
)"""
