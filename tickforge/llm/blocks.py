"""Look up a value for every item of every text without a row per item or a broadcast table.

Texts are cut into blocks of bounded size. A block lists its distinct items
once, and its texts refer to them by number. Values are joined to the blocks'
lists, which are far shorter than the texts, and summed back inside each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.session import cut_lineage


class _Block:
    """The distinct items of one block and the texts since the last batch of rows."""

    def __init__(self, number: int):
        self.number, self.held = number, 0
        self.places: dict[bytes, int] = {}
        self.weights: list[int] = []
        self.begin()

    def begin(self) -> None:
        self.found: list[int] = []
        self.times: list[int] = []
        self.sizes: list[int] = []

    def add(self, counts: dict[bytes, int], weight: int) -> None:
        for item, n in counts.items():
            place = self.places.setdefault(item, len(self.places))
            if place == len(self.weights):
                self.weights.append(n * weight)
            else:
                self.weights[place] += n * weight
            self.found.append(place)
        self.times += counts.values()
        self.sizes.append(len(counts))

    def texts(self, keys: pa.Array) -> list[pa.Array]:
        """One row per text; its items in order of number, each as the step from the one before."""
        row = np.repeat(np.arange(len(keys)), self.sizes)
        found, times = np.array(self.found, np.int64), np.array(self.times, np.int64)
        order = np.lexsort((found, row))
        row, found = np.repeat(row[order], times[order]), np.repeat(found[order], times[order])
        steps = np.diff(found, prepend=0)
        bounds = np.searchsorted(row, np.arange(len(keys) + 1))
        starts = bounds[:-1][np.diff(bounds) > 0]
        steps[starts] = found[starts]
        self.begin()
        n = len(keys)
        return [keys, pa.array(np.full(n, self.number)), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int32()),
                pa.nulls(n, pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(steps, pa.int32()))]

    def items(self, kind: pa.DataType) -> list[pa.Array]:
        n = len(self.places)
        return [pa.nulls(n, kind), pa.array(np.full(n, self.number)), pa.array(self.places, pa.binary()),
                pa.array(np.arange(n, dtype=np.int32)), pa.array(self.weights, pa.int64()),
                pa.nulls(n, pa.list_(pa.int32()))]


def encode(rows: DataFrame, items: Callable[[bytes], dict[bytes, int]], key: str, text: str, weight: str,
           size: int = 32_000_000) -> DataFrame:
    """Write the blocks of a table once and return them.

    ``items`` gives the items of a text (binary) with their number. A row of
    the result is a text (``key`` and ``steps``) or an item of a block
    (``item``, ``place`` and ``weight``, the sum of ``weight`` times number over
    the block's texts). ``size``: bytes of text in a block, unless one is longer.
    """
    kind = T.StructType([rows.schema[key], *T.StructType.fromDDL(
        "block long, item binary, place int, weight long, steps array<int>").fields])
    names = [f.name for f in kind.fields]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(TaskContext.get().partitionId() << 32)
        keys = None
        for batch in batches:
            keys, start = batch.column(key), 0
            for i, (content, w) in enumerate(zip(batch.column(text), batch.column(weight).to_pylist())):
                raw = content.as_py()
                block.add(items(raw), w)
                block.held += len(raw)
                full = block.held >= size
                if full or len(block.found) > 1_000_000:
                    yield pa.RecordBatch.from_arrays(block.texts(keys.slice(start, i + 1 - start)), names)
                    start = i + 1
                if full:
                    yield pa.RecordBatch.from_arrays(block.items(keys.type), names)
                    block = _Block(block.number + 1)
            if start < len(keys):
                yield pa.RecordBatch.from_arrays(block.texts(keys.slice(start)), names)
        if block.places:
            yield pa.RecordBatch.from_arrays(block.items(keys.type), names)

    return cut_lineage(rows.select(key, text, weight).mapInArrow(blocks, kind))


def item_weights(blocks: DataFrame) -> DataFrame:
    """Every distinct item of all blocks with its total weight."""
    return blocks.filter("item is not null").groupBy("item").agg(F.sum("weight").alias("weight"))


def sum_values(blocks: DataFrame, values: DataFrame, key: str,
               derive: Callable[[pa.Table], dict[str, np.ndarray]], names: list[str]) -> DataFrame:
    """For each text, its number of items as ``n_items`` and the sums over them of the values ``names``.

    ``values`` has a row for every item of the blocks; ``derive`` makes the
    named values from its columns, inside each block. Items meet their values by
    a 64-bit hash, which keeps long items out of the join.
    """
    carried = [c for c in values.columns if c != "item"]
    lists = (blocks.filter("item is not null").select("block", "place", F.xxhash64("item").alias("_id"))
             .join(values.select(F.xxhash64("item").alias("_id"), *carried), "_id")
             .select(F.col("block").alias("of"), "place", *carried))
    texts = blocks.filter("item is null").select("block", key, "steps")
    schema = T.StructType([blocks.schema[key], T.StructField("n_items", T.LongType()),
                           *[T.StructField(c, T.DoubleType()) for c in names]])

    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        steps = left["steps"].combine_chunks()
        lengths = steps.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        places = np.cumsum(steps.flatten().to_numpy(), dtype=np.int64)
        before = np.concatenate([[0], places])[ends - lengths]
        places -= np.repeat(before, lengths)
        order = np.empty(right.num_rows, np.int64)
        order[right["place"].to_numpy()] = np.arange(right.num_rows)
        derived = derive(right)
        out = [left[key], pa.array(lengths)]
        for c in names:
            total = np.concatenate([[0.0], np.cumsum(derived[c][order][places])])
            out.append(pa.array(total[ends] - total[ends - lengths]))
        return pa.table(out, [key, "n_items", *names])

    return texts.groupBy("block").cogroup(lists.groupBy("of")).applyInArrow(add, schema)
