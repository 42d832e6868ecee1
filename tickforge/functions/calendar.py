"""Calendar expressions: weekdays, nth weekday of a month, Easter, holiday observance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """The n-th given weekday (Monday 0) of a month; ``n = -1`` is the last one."""
    if n == -1:
        last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
        return F.date_sub(last, (F.weekday(last) - weekday + 7) % 7)
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(first, (F.lit(weekday) - F.weekday(first) + 7) % 7 + 7 * (n - 1))


def with_western_easter(df: DataFrame, year: str, name: str = "easter") -> DataFrame:
    """Add Gregorian Easter Sunday of ``year`` by the anonymous (Meeus/Jones/Butcher) algorithm.

    Each intermediate term is its own column, so the expression stays small.
    """
    y = F.col(year)
    steps = [("_ea", y % 19), ("_eb", F.floor(y / 100)), ("_ec", y % 100)]
    steps += [("_ed", F.floor(F.col("_eb") / 4)), ("_ee", F.col("_eb") % 4),
              ("_ef", F.floor((F.col("_eb") + 8) / 25))]
    steps += [("_eg", F.floor((F.col("_eb") - F.col("_ef") + 1) / 3))]
    steps += [("_eh", (19 * F.col("_ea") + F.col("_eb") - F.col("_ed") - F.col("_eg") + 15) % 30),
              ("_ei", F.floor(F.col("_ec") / 4)), ("_ek", F.col("_ec") % 4)]
    steps += [("_el", (32 + 2 * F.col("_ee") + 2 * F.col("_ei") - F.col("_eh") - F.col("_ek")) % 7)]
    steps += [("_em", F.floor((F.col("_ea") + 11 * F.col("_eh") + 22 * F.col("_el")) / 451))]
    steps += [("_es", F.col("_eh") + F.col("_el") - 7 * F.col("_em") + 114)]
    out = df
    for col_name, expr in steps:
        out = out.withColumn(col_name, expr)
    out = out.withColumn(name, F.make_date(y, F.floor(F.col("_es") / 31).cast("int"),
                                           (F.col("_es") % 31 + 1).cast("int")))
    return out.drop(*[c for c, _ in steps])


def observed(d: Column) -> Column:
    """Saturday holidays move to the Friday before, Sunday ones to the Monday after."""
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_add(d, 1)).otherwise(d)


def week_ending_friday(d: Column) -> Column:
    """The Friday that ends the Saturday-to-Friday week holding ``d``."""
    return F.date_add(d, (F.lit(4) - F.weekday(d) + 7) % 7)


def add_trading_days(df: DataFrame, date_col: str, n: int, days: DataFrame, exchange: str | None = None,
                     name: str = "shifted") -> DataFrame:
    """Shift ``date_col`` by ``n`` trading days of a calendar table ``(exchange, cal_date, day_no)``.

    A date that is not a trading day counts from the trading day before it.
    The calendar holds one row per trading day, so it joins by broadcast.
    """
    cal = days if exchange is None else days.filter(F.col("exchange") == exchange)
    cal = cal.select("cal_date", "day_no")
    from pyspark.sql import Window
    w = Window.orderBy("cal_date")
    spine = cal.select(F.col("cal_date"), F.col("day_no"))
    lo = spine.agg(F.min("cal_date"), F.max("cal_date")).first()
    every = (df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(lo[0]), F.lit(lo[1]))).alias("cal_date"))
             .join(spine, "cal_date", "left")
             .withColumn("day_no", F.last("day_no", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    start = every.select(F.col("cal_date").alias(date_col), F.col("day_no").alias("_d"))
    target = spine.select(F.col("day_no").alias("_t"), F.col("cal_date").alias(name))
    return (df.join(F.broadcast(start), date_col, "left")
            .join(F.broadcast(target), F.col("_d") + F.lit(n) == F.col("_t"), "left").drop("_d", "_t"))


def localize(ts_local: Column, zone: str) -> Column:
    """A zone-free wall-clock time interpreted in ``zone``, as an instant."""
    return F.to_utc_timestamp(ts_local.cast("timestamp"), zone)


def in_dst_gap(ts_local: Column, zone: str) -> Column:
    """True for wall-clock times that do not exist in ``zone`` (skipped by a daylight-saving change)."""
    back = F.from_utc_timestamp(localize(ts_local, zone), zone)
    return back != ts_local.cast("timestamp")
