"""Score texts with a context-tree-weighted byte model that is learned from the corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.blocks import encode, item_weights, sum_values
from tickforge.session import cut_lineage, release
from tickforge.sources.tables import read_table

#: Bytes of context.
DEPTH = 5

END = b""


def text_tokens(text: bytes) -> dict[bytes, int]:
    """The words of a text, lower-cased in A-Z, with their numbers, and one end token."""
    return {**Counter(text.lower().split()), END: 1}


def running_text(text: bytes) -> bytes:
    """The words of a text, lower-cased in A-Z, with a space behind each, then a line break."""
    return b" ".join([*text.lower().split(), b"\n"])


def byte_contexts(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts behind the ``DEPTH`` bytes before it, packed into a number; zeros stand before a text."""
    raw = np.frombuffer(b"".join(bytes(DEPTH) + t for t in texts), np.uint8)
    packed = np.zeros(len(raw) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        packed <<= 8
        packed |= raw[i:len(packed) + i]
    ends = np.cumsum([len(t) + DEPTH for t in texts])[:-1] - DEPTH
    keep = np.ones(len(packed), bool)
    keep[ends[:, None] + np.arange(DEPTH)] = False
    return packed[keep]


def portions(texts: Iterable[bytes], size: int = 2_000_000) -> Iterator[list[bytes]]:
    """Texts in lists of about ``size`` bytes, which bound the memory for their contexts."""
    held, n = [], 0
    for t in texts:
        held.append(t)
        n += len(t)
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def add_up(packed: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers and their summed weights."""
    distinct, at = np.unique(packed, return_inverse=True)
    return distinct, np.bincount(at, weight, len(distinct)).astype(np.int64)


def context_blocks(rows: DataFrame, size: int = 32_000_000) -> DataFrame:
    """Write running texts in blocks of ``size`` bytes, and each block's distinct contexts once.

    Expects ``key``, ``text`` and ``weight`` (0 or 1). A row of the result is a
    text (numbered by ``row``) or a context of a block (``packed``, with the
    sum of ``weight`` over its occurrences).
    """
    kind = T.StructType([rows.schema["key"], *T.StructType.fromDDL(
        "block long, row long, text binary, packed long, weight long").fields])
    names = [f.name for f in kind.fields]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = row = TaskContext.get().partitionId() << 32
        found, held, kind_of_key = [], 0, None

        def contexts() -> pa.RecordBatch:
            packed, weight = add_up(*(np.concatenate(x) for x in zip(*found)))
            n = len(packed)
            return pa.RecordBatch.from_arrays([pa.nulls(n, kind_of_key), pa.array(np.full(n, block)), pa.nulls(n, pa.int64()),
                                               pa.nulls(n, pa.binary()), pa.array(packed), pa.array(weight)], names)

        for batch in batches:
            keys, weights, start = batch.column("key"), batch.column("weight"), 0
            kind_of_key = keys.type
            for texts in portions(running_text(t.as_py()) for t in batch.column("text")):
                n = len(texts)
                used = weights.slice(start, n)
                yield pa.RecordBatch.from_arrays([keys.slice(start, n), pa.array(np.full(n, block)), pa.array(np.arange(row, row + n)),
                                                  pa.array(texts, pa.binary()), pa.nulls(n, pa.int64()), used], names)
                for w in (0, 1):
                    part = [t for t, x in zip(texts, used.to_pylist()) if x == w]
                    if part:
                        packed, times = np.unique(byte_contexts(part), return_counts=True)
                        found.append((packed, times * w))
                start, row, held = start + n, row + n, held + sum(map(len, texts))
                if held >= size:
                    yield contexts()
                    block, found, held = block + 1, [], 0
        if found:
            yield contexts()

    return cut_lineage(rows.select("key", "text", "weight").mapInArrow(blocks, kind))


def sum_contexts(blocks: DataFrame, tree: DataFrame) -> DataFrame:
    """The summed ``score`` of all bytes of each text, from the score of every context."""
    packed = F.conv(F.hex("item"), 16, 10).cast("long")
    lists = (blocks.filter("packed is not null").select("block", "packed")
             .join(tree.select(packed.alias("packed"), "score"), "packed").select(F.col("block").alias("of"), "packed", "score"))
    schema = T.StructType([blocks.schema["key"], *T.StructType.fromDDL("row long, score double").fields])

    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        known, score = right["packed"].combine_chunks(), right["score"].to_numpy()
        sums = []
        for texts in portions(t.as_py() for t in left["text"]):
            at = pc.index_in(pa.array(byte_contexts(texts)), value_set=known).to_numpy()
            sums.append(np.add.reduceat(score[at], np.cumsum([0, *map(len, texts)])[:-1]))
        return pa.table([left["key"], left["row"], pa.array(np.concatenate(sums))], ["key", "row", "score"])

    texts = blocks.filter("packed is null").select("block", "key", "row", "text")
    return texts.groupBy("block").cogroup(lists.groupBy("of")).applyInArrow(add, schema)


def log_gamma(x, log):
    """Natural logarithm of the gamma function for x > 0, by Stirling's series eight steps up.

    Takes columns or arrays, with the fitting ``log``.
    """
    z = x + 8
    series = (z - 0.5) * log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - sum(log(x + i) for i in range(8))


def log_kt(zeros, ones, log):
    """Log-probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log) - math.log(math.pi) - log_gamma(zeros + ones + 1.0, log)


def shorter(node, depth: int):
    """The node for the same decision whose context is the last ``depth`` bytes; takes columns or arrays."""
    mask = (1 << (8 * depth)) - 1 << 8 | 255
    return node.bitwiseAND(mask) if isinstance(node, Column) else node & mask


class Leaves:
    """The decisions behind full contexts, from packed numbers (context, byte) and their counts.

    A node is a context and the bits of the byte so far behind a leading one.
    """

    def __init__(self, packed: np.ndarray, weight: np.ndarray):
        i = np.arange(8)
        byte = (packed & 255)[:, None]
        nodes = (packed >> 8 << 8)[:, None] | (1 << i) | (byte >> (8 - i))
        self.bit = (byte >> (7 - i)) & 1
        self.node, at = np.unique(nodes, return_inverse=True)
        self.at = at.reshape(nodes.shape)
        weights = np.broadcast_to(weight[:, None], nodes.shape)
        self.ones = np.bincount(self.at.ravel(), (weights * self.bit).ravel(), len(self.node))
        self.zeros = np.bincount(self.at.ravel(), (weights * (1 - self.bit)).ravel(), len(self.node))


def leaf_sums(counts: DataFrame) -> DataFrame:
    """Counts and KT log-probabilities of the full contexts, summed for the contexts one byte shorter."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("packed", pa.int64()), ("weight", pa.int64())]))
        leaves = Leaves(rows["packed"].to_numpy(), rows["weight"].to_numpy())
        node, at = np.unique(shorter(leaves.node, DEPTH - 1), return_inverse=True)
        best = log_kt(leaves.zeros, leaves.ones, np.log)
        yield pa.RecordBatch.from_arrays([pa.array(node), *[pa.array(np.bincount(at, x, len(node)))
                                                            for x in (leaves.zeros, leaves.ones, best)]],
                                         ["node", "zeros", "ones", "best"])

    by_context = counts.select("packed", "weight").repartition(F.shiftright("packed", 8))
    return by_context.mapInArrow(add, "node long, zeros double, ones double, best double")


def leaf_scores(counts: DataFrame, mixed: DataFrame, n_groups: int) -> DataFrame:
    """Log10-probability of each byte in its full context, given the mixture over all shorter ones."""
    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return pa.table({"packed": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        leaves = Leaves(left["packed"].to_numpy(), left["weight"].to_numpy())
        nodes = right["node"].to_numpy()
        order = np.argsort(nodes)
        above = order[np.searchsorted(nodes, shorter(leaves.node, DEPTH - 1), sorter=order)]
        seen = leaves.zeros + leaves.ones
        estimate = np.where(seen > 0, (leaves.ones + 0.5) / (seen + 1), right["kt"].to_numpy()[above])
        one = (right["p"].to_numpy()[above] + right["rest"].to_numpy()[above] * estimate)[leaves.at]
        return pa.table({"packed": left["packed"], "score": np.log10(np.where(leaves.bit == 1, one, 1 - one)).sum(axis=1)})

    def group(node: Column) -> Column:
        return F.pmod(F.xxhash64(F.shiftright(shorter(node, DEPTH - 1), 8)), F.lit(n_groups))

    left = counts.select("packed", "weight", group(F.col("packed")).alias("_left"))
    right = mixed.withColumn("_right", group(F.col("node")))
    return (left.groupBy("_left").cogroup(right.groupBy("_right")).applyInArrow(add, "packed long, score double"))


def context_tree(counts: DataFrame) -> DataFrame:
    """Log10-probability of each byte in its context, from rows ``(item, weight)`` of contexts and their counts.

    A byte is eight binary decisions, and each decision (named by the bits
    before it) has a context tree of its own. A node of the tree is a context
    of 0 to ``DEPTH`` bytes. From the leaves up, each node's weighted
    probability is the mean of its own KT estimate and the product over its
    longer contexts. From the root down, the share by which a node's own
    estimate won mixes the estimates of all depths into one prediction. A
    context never seen in training predicts as the longest seen part of it does.
    """
    packed = F.conv(F.hex("item"), 16, 10).cast("long")
    counts = cut_lineage(counts.select("item", "weight", packed.alias("packed")))
    level, levels = leaf_sums(counts), []
    for depth in range(DEPTH - 1, -1, -1):
        level = (level.groupBy(shorter(F.col("node"), depth).alias("node"))
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("best").alias("split")))
        level = level.withColumn("kt", log_kt(F.col("zeros"), F.col("ones"), F.log))
        top, gap = F.greatest("kt", "split"), F.abs(F.col("kt") - F.col("split"))
        level = cut_lineage(level.select(
            "node", "zeros", "ones", (top + F.log1p(F.exp(-gap)) - math.log(2)).alias("best"),
            (1 / (1 + F.exp(F.least(F.col("split") - F.col("kt"), F.lit(700.0))))).alias("own")))
        levels.append(level)
    written = [counts, *levels]

    seen = F.col("zeros") + F.col("ones")
    estimate = (F.col("ones") + 0.5) / (seen + 1)
    mixed = levels.pop().select("node", estimate.alias("kt"), (F.col("own") * estimate).alias("p"),
                                (1 - F.col("own")).alias("rest"))
    for depth in range(1, DEPTH):
        above = mixed.withColumnsRenamed({"node": "_node", "kt": "_kt", "p": "_p", "rest": "_rest"})
        kt = F.when(seen > 0, estimate).otherwise(F.col("_kt"))
        own = F.when(seen > 0, F.col("own")).otherwise(1.0)
        mixed = levels.pop().join(above, shorter(F.col("node"), depth - 1) == F.col("_node")).select(
            "node", kt.alias("kt"), (F.col("_p") + F.col("_rest") * own * kt).alias("p"),
            (F.col("_rest") * (1 - own)).alias("rest"))
    scores = leaf_scores(counts, mixed, counts.count() // 200_000 + 1)
    scores = cut_lineage(scores.select(F.unhex(F.lpad(F.hex("packed"), 2 * DEPTH + 2, "0")).alias("item"), "score"))
    for stage in written:
        release(stage)
    return scores


def score_texts(docs: DataFrame, train: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10-probability of every text under a byte model learned from the rows where ``train`` is true.

    Tokens are words between ASCII white space, lower-cased in A-Z, then one
    end token. The model predicts each byte of the running text from the bytes
    before it, across word borders. Divided by the bytes of a text, the negative
    score is its code length per byte.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a unigram word model with one added to
    every count) and ``score``. Null and empty texts are one end token. With no
    training rows every byte has probability 1/256.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"),
                       F.coalesce(F.col(train), F.lit(False)).cast("long").alias("weight"))
    blocks = context_blocks(rows)
    counts = blocks.filter("packed is not null").groupBy("packed").agg(F.sum("weight").alias("weight"))
    item = F.unhex(F.lpad(F.hex("packed"), 2 * DEPTH + 2, "0"))
    tree = context_tree(counts.select(item.alias("item"), "weight"))
    scores = cut_lineage(sum_contexts(blocks, tree))
    release(tree)
    texts = encode(blocks.filter("packed is null"), text_tokens, "row", "text", "weight")
    release(blocks)
    tokens = cut_lineage(item_weights(texts))
    total, distinct = tokens.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count_if(F.col("weight") > 0)).first()

    def derive(t: pa.Table) -> dict[str, np.ndarray]:
        seen = t["weight"].to_numpy()
        return {"n_known": (seen > 0).astype(float), "base_score": np.log10((seen + 1) / (total + distinct + 1))}

    found = sum_values(texts, tokens, "row", derive, ["n_known", "base_score"])
    return found.join(scores, "row").select(
        F.col("key").alias(key), F.col("n_items").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of its id, is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs.withColumn("train", ~held_out), "train")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
