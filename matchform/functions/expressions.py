"""Scalar column expressions: date parsing, name trimming, points, flags and prices.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, next line (U+0085) and the separator categories
# (space, no-break space, the U+2000 family, ideographic space, line and
# paragraph separators).  The class reads the same in Java and RE2 syntax.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# A day-first date: one- or two-digit day and month, two- or four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z"

# Result codes of the outcome model: home win, draw, away win.
RESULT_CODES = {"H": 0.0, "D": 1.0, "A": 2.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def day_first_date(c: Column | str) -> Column:
    """Read day-first text as a date: d/m/yyyy, or d/m/yy meaning 20yy.

    Outer white space is ignored.  Anything else, including impossible days
    such as 31/02, gives null; text is never read month-first.
    """
    plain, stripped = _col(c), strip_outer_space(c)
    # Most text has no outer space, and stripping takes longer than reading the date.
    return F.when(plain.rlike(DAY_FIRST_PATTERN), _short_or_long_year(plain)).when(
        stripped.rlike(DAY_FIRST_PATTERN), _short_or_long_year(stripped)
    )


def _short_or_long_year(text: Column) -> Column:
    """The date of text that matches ``DAY_FIRST_PATTERN``; a failed attempt with the other format would be slow."""
    return F.when(text.rlike(r"[0-9]{4}\z"), F.try_to_date(text, "d/M/yyyy")).otherwise(F.try_to_date(text, "d/M/yy"))


def match_points(result: Column | str, side: str) -> Column:
    """Points a side earned: 3 for a win, 1 for a draw, 0 otherwise (also null)."""
    r = _col(result)
    return F.when(r == side, F.lit(3)).when(r == "D", F.lit(1)).otherwise(F.lit(0))


def result_flag(result: Column | str, value: str) -> Column:
    """1 when the result is exactly ``value``, else 0; never null."""
    return F.when(_col(result) == value, F.lit(1)).otherwise(F.lit(0))


def known_odds(odds: Column | str) -> Column:
    """Decimal odds as a double, with NaN read as missing (NaN > 0 is true in Spark)."""
    o = _col(odds).cast("double")
    return F.when(~F.isnan(o), o)


def inverse_odds(odds: Column | str) -> Column:
    """Implied probability 1 / odds, null when the odds are null, NaN or 0."""
    return F.try_divide(F.lit(1.0), known_odds(odds))


def encode_result(result: Column | str) -> Column:
    """Result code H=0, D=1, A=2; any other text or null gives null."""
    r = _col(result)
    out = F.lit(None).cast("double")
    for code, value in reversed(list(RESULT_CODES.items())):
        out = F.when(r == code, F.lit(value)).otherwise(out)
    return out


def expected_value(prob: Column | str, odds: Column | str) -> Column:
    """Profit per unit staked: prob x odds - 1; null when the odds are null, NaN or 0."""
    o = known_odds(odds)
    return F.when(o != 0, _col(prob) * o - F.lit(1.0))
