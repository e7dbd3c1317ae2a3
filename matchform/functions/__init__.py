"""Column expressions shared by the jobs."""

from matchform.functions.expressions import (
    DAY_FIRST_PATTERN,
    RESULT_CODES,
    WHITE_SPACE_CLASS,
    day_first_date,
    encode_result,
    expected_value,
    inverse_odds,
    match_points,
    result_flag,
    strip_outer_space,
)

__all__ = [
    "DAY_FIRST_PATTERN",
    "RESULT_CODES",
    "WHITE_SPACE_CLASS",
    "day_first_date",
    "encode_result",
    "expected_value",
    "inverse_odds",
    "match_points",
    "result_flag",
    "strip_outer_space",
]
