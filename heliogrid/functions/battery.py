"""The single-hour battery rule.

With stored energy ``a``, ``d = consm - gen`` and ``s = -d``, the first matching
case gives (bat_acc, excess, bat, pool):

=========  ===============  ===========================
status     condition        result
=========  ===============  ===========================
N          d > 0, d > a     0, 0, 0, d - a
C          d > 0, d > a     0, 0, a, d
N          d > 0, d <= a    a - d, 0, d, 0
C or X     d > 0, d <= a    0, 0, a, d - a
N          d <= 0           a + s, s, s, 0
C          d <= 0           a + s, s, s, 0
otherwise                   0, s, a + s, 0
=========  ===============  ===========================

Mode N carries the battery without losses; C and X are alternative strategies
kept for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUSES = ("N", "C", "X")


def battery_step(status: Column, gen: Column, consm: Column, stored: Column) -> Column:
    """``struct(bat_acc, excess, bat, pool)`` for one hour under the given status."""
    a = stored
    d = consm - gen
    s = -d
    zero = a - a  # a zero of the same type as the stored energy

    def pick(*values):
        return F.struct(*[v.alias(n) for v, n in zip(values, ("bat_acc", "excess", "bat", "pool"))])

    deficit = d > 0
    return (F.when(deficit & (d > a) & (status == "N"), pick(zero, zero, zero, d - a))
            .when(deficit & (d > a) & (status == "C"), pick(zero, zero, a, d))
            .when(deficit & (d <= a) & (status == "N"), pick(a - d, zero, d, zero))
            .when(deficit & (d <= a) & status.isin("C", "X"), pick(zero, zero, a, d - a))
            .when(~deficit & (status == "N"), pick(a + s, s, s, zero))
            .when(~deficit & (status == "C"), pick(a + s, s, s, zero))
            .otherwise(pick(zero, s, a + s, zero)))
