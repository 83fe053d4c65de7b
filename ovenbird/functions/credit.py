"""Credit scoring expressions.

The score is a draw from 300 to 600 inclusive plus an income bonus, capped at 990
with no lower bound.  The draw is a keyed hash of the seed and the user id, so it
is reproducible and independent of partitioning, order and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_LOW = 300
DRAW_SPAN = 301          # draws cover DRAW_LOW .. DRAW_LOW + DRAW_SPAN - 1 = 600
SCORE_CAP = 990
BONUS_PER_THOUSAND = 10
GRADE_A_FROM = 800
GRADE_B_FROM = 600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def income_bonus(income: Column | str) -> Column:
    """Ten points per whole thousand of income, flooring toward minus infinity.

    -1500 gives -20, -1 gives -10; NULL gives NULL.  BIGINT result.
    """
    return F.floor(_col(income).cast("double") / F.lit(1000.0)) * F.lit(BONUS_PER_THOUSAND)


def keyed_draw(user_id: Column | str, seed: int | str = 42) -> Column:
    """300 + (first 8 hex digits of MD5 of UTF-8 '<seed>:<user_id>', unsigned) mod 301."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(user_id)))
    leading = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (F.lit(DRAW_LOW) + F.pmod(leading, F.lit(DRAW_SPAN))).cast("int")


def credit_score(income: Column | str, draw: Column) -> Column:
    """min(draw + income bonus, 990) as INT; NULL when income or draw is NULL.

    ``least`` skips NULLs, so the guard keeps a NULL income from scoring 990.  A
    score outside the INT range gives NULL rather than failing the batch.
    """
    income = _col(income)
    raw = F.least(draw.cast("long") + income_bonus(income), F.lit(SCORE_CAP).cast("long"))
    return F.when(income.isNotNull() & draw.isNotNull(), raw.try_cast("int"))


def credit_grade(score: Column | str) -> Column:
    """'A' from 800, 'B' from 600, otherwise 'C'; NULL for a NULL score."""
    score = _col(score)
    return (F.when(score >= GRADE_A_FROM, F.lit("A"))
            .when(score >= GRADE_B_FROM, F.lit("B"))
            .when(score.isNotNull(), F.lit("C")))
