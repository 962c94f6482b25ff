"""Shared Column expressions: stage handling, won/lost flags and exact rounding.

Each business measure is defined once here and composed by the operators.
All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven stage names of the sales pipeline, in their standard spelling.
STAGES = ("Lead", "Qualified", "Proposal", "Negotiation", "Closed Won", "Closed Lost", "In Progress")
# The six stages in pipeline order, used to sort stage reports.
PIPELINE_ORDER = ("Lead", "Qualified", "Proposal", "Negotiation", "Closed Won", "Closed Lost")
WON = "Closed Won"
LOST = "Closed Lost"

SUM_MONEY = T.DecimalType(22, 2)
_INT = T.DecimalType(28, 0)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def collapse_ws(c: Column | str) -> Column:
    """Trim, then turn every inner run of white space into one blank."""
    return F.regexp_replace(trim_ws(c), r"\s+", " ")


def stage_key(c: Column | str = "stage") -> Column:
    """Stage as a comparison key: trimmed and lower case."""
    return F.lower(trim_ws(c))


def canonical_stage(c: Column | str = "stage") -> Column:
    """Known stages in their standard spelling; other values trimmed; null stays null."""
    key = stage_key(c)
    out = None
    for name in STAGES:
        out = (F.when(key == name.lower(), F.lit(name)) if out is None
               else out.when(key == name.lower(), F.lit(name)))
    return out.otherwise(trim_ws(c))


def is_won(c: Column | str = "stage") -> Column:
    """True for Closed Won in any case or padding; false (never null) otherwise."""
    return F.coalesce(stage_key(c) == WON.lower(), F.lit(False))


def is_lost(c: Column | str = "stage") -> Column:
    return F.coalesce(stage_key(c) == LOST.lower(), F.lit(False))


def pipeline_position(c: Column | str = "stage") -> Column:
    """1-based place of a stage in pipeline order; 0 for other or null stages."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in PIPELINE_ORDER]), col(c)).cast("int"),
        F.lit(0),
    )


def cents(x: Column | str) -> Column:
    """A money amount with two decimals as an exact whole number of cents."""
    return (col(x) * 100).cast(_INT)


def round_div(num: Column, den: Column, digits: int) -> Column:
    """`num / den` rounded half away from zero to `digits` decimals, exactly.

    `num` and `den` must hold whole numbers (counts, or cents).  With
    N = |num| * 10^digits and D = |den|, the rounded magnitude is
    floor((2N + D) / 2D); it is taken as (t - t % b) / b with t = 2N + D and
    b = 2D, a division that is exact in decimal arithmetic, so no intermediate
    rounding can move the result across a half.  Null when `den` is null or
    zero, or `num` is null.
    """
    scale = F.lit(10 ** digits).cast(_INT)
    n = F.abs(num.cast(_INT)) * scale
    d = F.abs(den.cast(_INT))
    top = n * 2 + d
    bottom = d * 2
    q = (top - top % bottom) / bottom
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    value = (signed / scale).cast(T.DecimalType(38, digits))
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), value)


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """Percent `100 * part / whole`, rounded half away from zero; inputs are whole numbers."""
    return round_div(part.cast(_INT) * 100, whole, digits)


def money_pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """Percent of two money amounts (two decimals each), exact."""
    return pct(cents(part), cents(whole), digits)


def money_mean(total: Column, count: Column, digits: int) -> Column:
    """Exact rounded mean of money values given their sum and count."""
    return round_div(cents(total), count.cast(_INT) * 100, digits)


def ratio_double(total: Column, count: Column) -> Column:
    """Plain mean as a double; null when the count is zero."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def win_rate(won: Column, lost: Column) -> Column:
    """100 x won / (won + lost) to one decimal, exact; null when nothing closed."""
    return pct(won, won + lost, 1)
