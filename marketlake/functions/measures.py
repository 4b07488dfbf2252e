"""Measures and labels used across reports, written as JVM-side expressions.

Money is ``decimal(18,2)`` and every sum stays exact.  Averages and shares are
computed by :func:`ratio`, which rounds an exact quotient half away from zero,
so a report never goes through a binary float or an early rounding step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gmv_line(price: str = "item_price", freight: str = "freight_value") -> Column:
    """Gross merchandise value of one item row: price plus freight, NULL as 0."""
    zero = F.lit(Decimal("0.00")).cast(T.DecimalType(18, 2))
    return F.coalesce(F.col(price), zero) + F.coalesce(F.col(freight), zero)


def sum_money(expr: Column, precision: int = 28) -> Column:
    """Exact sum of a money expression, typed ``decimal(precision, 2)``; 0 when empty."""
    dtype = T.DecimalType(precision, 2)
    return F.coalesce(F.sum(expr), F.lit(0)).cast(dtype)


def category(english: str = "category_english", name: str = "category_name") -> Column:
    """Report category: English name, else Portuguese name, else 'unknown'."""
    return F.coalesce(F.col(english), F.col(name), F.lit("unknown"))


def days_late(delivered: str = "delivered_customer_ts",
              estimated: str = "estimated_delivery_ts") -> Column:
    """Calendar days from the estimated to the actual delivery date; negative is early."""
    return F.datediff(F.to_date(F.col(delivered)), F.to_date(F.col(estimated)))


def date_id(ts: str | Column) -> Column:
    """``yyyymmdd`` integer key of a zone-less timestamp or date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_label(ts: str) -> Column:
    """'YYYY-MM-DD' cut from the zone-less timestamp as written."""
    return F.substring(F.col(ts).cast("string"), 1, 10)


def hour_label(ts: str) -> Column:
    """'YYYY-MM-DD HH:00' cut from the zone-less timestamp as written."""
    return F.concat(F.substring(F.col(ts).cast("string"), 1, 13), F.lit(":00"))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a zone-less timestamp or date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_date(F.year(c), F.month(c), F.lit(1))


def iso_weekday(ts: str | Column) -> Column:
    """ISO weekday number, 1 = Monday to 7 = Sunday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.weekday(F.to_date(c)) + 1).cast("int")


def ratio(num: Column, den: Column, scale: int, num_scale: int = 0, den_scale: int = 0,
          precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num_scale`` and ``den_scale`` are the decimal places of the inputs (0 for
    counts, 2 for money).  Both are lifted to whole numbers ``n`` and ``d``;
    the quotient in units of the last output place is ``(2|n| + d) div 2d``
    with the sign of ``n / d``.  NULL when ``den`` is NULL or 0.
    """
    k = max(num_scale, den_scale, 0)
    whole = T.DecimalType(38, 0)
    n = (num * F.lit(10 ** (scale + k))).cast(whole)
    d = (den * F.lit(10 ** k)).cast(whole)
    magnitude = F.call_function("div", (F.abs(n) * 2 + F.abs(d)).cast(whole),
                                (F.abs(d) * 2).cast(whole))
    negative = (n < 0) != (d < 0)
    units = F.when(d != 0, F.when(negative & (n != 0), -magnitude).otherwise(magnitude))
    step = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    return (units.cast(T.DecimalType(20, 0)) * step).cast(T.DecimalType(precision, scale))


def ratio_or_zero(num: Column, den: Column, scale: int, num_scale: int = 0,
                  den_scale: int = 0, precision: int = 18) -> Column:
    """Like :func:`ratio`, but 0 instead of NULL when the divisor is 0."""
    zero = F.lit(0).cast(T.DecimalType(precision, scale))
    return F.coalesce(ratio(num, den, scale, num_scale, den_scale, precision), zero)


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one zone-less timestamp to another, whatever the session's time zone."""
    def of_day(name: str) -> Column:
        return F.hour(name) * 3600 + F.minute(name) * 60 + F.second(name)

    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("long")
    return days * 86400 + of_day(end) - of_day(start)
