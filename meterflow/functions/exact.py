"""Order-independent, mergeable sums.

Double addition depends on the order of the operands, which in Spark depends
on partitioning and, in streams, on how input is split into micro-batches.
Sums therefore run in decimal and are converted back once, so a result is the
same for any plan, retry or batch split.

A value with more digits than the decimal type holds (beyond ten decimals, or
28 digits before the point) is never cut: a sum that has one is the plain
double sum instead, right to a double's precision.

A sum's state is a struct that further states can be added to, so daily totals
can be kept and continued without the readings behind them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_TYPE = "decimal(38,10)"
#: Leaves room for one more digit, so that differences keep all decimals.
TERM_TYPE = "decimal(37,10)"

#: ``exact`` and ``rough`` are the decimal and the double sum, ``fits`` tells
#: whether the decimal one holds every digit, ``n`` counts the values.
STATE_TYPE = T.StructType([
    T.StructField("exact", T.DecimalType(38, 10)), T.StructField("rough", T.DoubleType()),
    T.StructField("fits", T.BooleanType()), T.StructField("n", T.LongType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _state(exact: Column, rough: Column, fits: Column, n: Column, over: WindowSpec | None) -> Column:
    exact, rough, fits, n = (x.over(over) if over is not None else x for x in (exact, rough, fits, n))
    fits = F.coalesce(fits, F.lit(True)) & (exact.isNotNull() | (F.coalesce(n, F.lit(0)) == 0))
    return F.struct(exact.alias("exact"), rough.alias("rough"), fits.alias("fits"), n.alias("n"))


def sum_state(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the state of the sum of doubles ``c``, or its running state
    over a window. Nulls are ignored."""
    v = _col(c)
    d = v.try_cast(SUM_TYPE)
    fits = F.when(v.isNotNull(), F.coalesce(d.cast("double") == v, F.lit(False)))
    return _state(F.try_sum(d), F.sum(v), F.bool_and(fits), F.count(v), over)


def merged_state(s: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the state that several states ``s`` make together."""
    s = _col(s)
    return _state(F.try_sum(s["exact"]), F.sum(s["rough"]), F.bool_and(s["fits"]), F.sum(s["n"]), over)


def added_states(a: Column | str, b: Column | str) -> Column:
    """Two states of one row added; a null one counts as no values."""
    a, b = _col(a), _col(b)
    exact = F.try_add(F.coalesce(a["exact"], F.lit(0).cast(SUM_TYPE)), F.coalesce(b["exact"], F.lit(0).cast(SUM_TYPE))).try_cast(SUM_TYPE)
    n = F.coalesce(a["n"], F.lit(0)) + F.coalesce(b["n"], F.lit(0))
    fits = F.coalesce(a["fits"], F.lit(True)) & F.coalesce(b["fits"], F.lit(True)) & exact.isNotNull()
    rough = F.coalesce(a["rough"], F.lit(0.0)) + F.coalesce(b["rough"], F.lit(0.0))
    return F.struct(exact.alias("exact"), rough.alias("rough"), fits.alias("fits"), n.alias("n"))


def negated_state(s: Column | str) -> Column:
    """The state of the same values with their signs flipped."""
    s = _col(s)
    return F.struct((-s["exact"]).alias("exact"), (-s["rough"]).alias("rough"), s["fits"].alias("fits"), s["n"].alias("n"))


def state_sum(s: Column | str) -> Column:
    """The sum that a state stands for, as a double (null for no values)."""
    s = _col(s)
    return F.when(s["n"] > 0, F.when(s["fits"], s["exact"].cast("double")).otherwise(s["rough"]))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: the sum of doubles, as a double (null for no input)."""
    return state_sum(sum_state(c))


def exact_difference(c: Column | str, other: Column | str) -> Column:
    """``c`` minus ``other`` (null: 0), as a double."""
    a, b = _col(c), F.coalesce(_col(other), F.lit(0.0))
    x, y = a.try_cast(TERM_TYPE), b.try_cast(TERM_TYPE)
    fits = (x.cast("double") == a) & (y.cast("double") == b)
    return F.when(F.coalesce(fits, F.lit(False)), (x - y).cast("double")).otherwise(a - b)


def exact_mean(c: Column | str) -> Column:
    """Unweighted mean: the exact sum as a double over the count."""
    return exact_sum(c) / F.count(c)
