"""Ranking keys and ratios that behave the same across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so that a
# different summation order cannot flip a ranking.
RANK_DECIMALS = 9
# Reported probabilities are rounded to this many decimals.
SCORE_DECIMALS = 6


def rank_key(score: Column | str, decimals: int = RANK_DECIMALS) -> Column:
    """Round a double score for ranking; infinities pass through unchanged."""
    score = F.col(score) if isinstance(score, str) else score
    finite = ~F.isnan(score) & (F.abs(score) != F.lit(float("inf")))
    return F.when(finite, F.round(score, decimals)).otherwise(score)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 (ANSI-safe)."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))
