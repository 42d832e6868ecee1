"""A user's own measure over overlapping frames of each series, without reading a frame again for every row."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

State = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Measure:
    """A measure as a summary that can be merged.

    ``start`` gives the summaries of single values, ``merge`` that of two
    neighbouring runs (earlier, later) and ``finish`` the number for a run. All
    work on arrays, one place per row, and null values never reach them.
    """
    start: Callable[[np.ndarray], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], np.ndarray]


def _merge_falls(a: State, b: State) -> State:
    wealth, low, peak, fall = a
    with np.errstate(divide="ignore", invalid="ignore"):
        across = np.where(peak > 0, wealth * b[1] / peak, np.inf)
    return wealth * b[0], np.minimum(low, wealth * b[1]), np.maximum(peak, wealth * b[2]), np.minimum(np.minimum(fall, b[3]), across)


#: Largest loss from a peak of compounded returns, the start included; 0 if wealth never falls.
#: A summary holds final wealth, lowest wealth, highest wealth and the deepest fall from an own peak.
WORST_DRAWDOWN = Measure(lambda r: (1 + r, 1 + r, 1 + r, np.ones_like(r)), _merge_falls, lambda s: np.minimum(s[1], s[3]) - 1)

#: A frame gives the first row (a position) of each row's frame, from the ordered times of one series.
Frame = Callable[[pd.Series], np.ndarray]


def latest(rows: int) -> Frame:
    """The latest ``rows`` rows, the row itself included."""
    return lambda times: np.maximum(np.arange(len(times)) - rows + 1, 0)


def to_date(period: str) -> Frame:
    """From the first row of the row's own calendar period: ``M``, ``Q`` or ``Y``."""
    def first(times: pd.Series) -> np.ndarray:
        periods = pd.to_datetime(times).dt.to_period(period)
        return np.flatnonzero(np.append(True, periods.to_numpy()[1:] != periods.to_numpy()[:-1]))[
            (periods != periods.shift()).cumsum().to_numpy() - 1]
    return first


def over_frames(values: np.ndarray, first: np.ndarray, measure: Measure) -> np.ndarray:
    """The measure of ``values[first[i]:i + 1]`` for each i; missing values are skipped, an empty frame gives NaN.

    Runs of 1, 2, 4, ... values are summarised once, each from two shorter
    ones; a frame is put together from the few runs that its length needs.
    """
    known = ~np.isnan(values)
    before = np.concatenate([[0], np.cumsum(known)])
    at, end = before[first], before[1:]
    out = np.full(len(values), np.nan)
    rows = np.flatnonzero(end > at)
    if not len(rows):
        return out
    at, length = at[rows].copy(), (end - at)[rows]
    runs, held, size = measure.start(values[known]), None, 1
    started = np.zeros(len(rows), bool)
    while size <= length.max():
        use = np.flatnonzero(length & size)
        part = tuple(s[at[use]] for s in runs)
        if held is None:
            held = tuple(np.zeros(len(rows), s.dtype) for s in runs)
        joined = measure.merge(tuple(s[use] for s in held), part)
        for whole, fresh, more in zip(held, part, joined):
            whole[use] = np.where(started[use], more, fresh)
        started[use] = True
        at[use] += size
        if 2 * size <= length.max():
            runs = measure.merge(tuple(s[:-size] for s in runs), tuple(s[size:] for s in runs))
        size *= 2
    out[rows] = measure.finish(held)
    return out


def rolling_measure(df: DataFrame, by: str, time: str, value: str, frames: Mapping[str, Frame],
                    measure: Measure = WORST_DRAWDOWN) -> DataFrame:
    """Add one column per entry of ``frames`` with the measure of ``value`` over each row's frame.

    A series (one ``by``) is held by one task, so it should be as long as a
    calendar, not as a tick feed. Nulls and NaN are skipped but keep their
    place in the frame; a frame without values gives null.
    """
    schema = T.StructType([df.schema[by], df.schema[time], *[T.StructField(name, T.DoubleType()) for name in frames]])

    def apply(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(time, ignore_index=True)
        values = series[value].to_numpy(float)
        return series[[by, time]].assign(**{name: over_frames(values, frame(series[time]), measure)
                                            for name, frame in frames.items()})

    found = df.select(by, time, value).groupBy(by).applyInPandas(apply, schema)
    return found.select(by, time, *[F.when(~F.isnan(name), F.col(name)).alias(name) for name in frames])
