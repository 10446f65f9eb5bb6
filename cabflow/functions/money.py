"""Exact money arithmetic.

Averages of dollar amounts are taken in whole cents with integer arithmetic, so
the result does not depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Dollars (double) to whole cents, rounding half away from zero. A decimal holds even
    absurd amounts, which a 64-bit number cannot."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * 100).cast("decimal(38,0)")


def mean_cents_to_dollars(cents_sum: Column, count: Column) -> Column:
    """Mean of ``count`` amounts whose cents add to ``cents_sum``, rounded to the cent
    with halves away from zero, as dollars. Null when ``count`` is 0.

    Computes ``sign(s) * ((2|s| + n) div 2n)``, an exact integer rounding of ``s / n``. Sums
    too large for that exceed what a double can tell apart to the cent, and are divided as such.
    """
    s = F.when(F.abs(cents_sum) < 10 ** 18, cents_sum).cast("bigint")
    n = count.cast("bigint")
    magnitude = F.call_function("div", F.abs(s) * 2 + n, n * 2)
    exact = (F.signum(s).cast("bigint") * magnitude).cast("double") / 100
    return F.when(n > 0, F.coalesce(exact, cents_sum.cast("double") / n / 100))
