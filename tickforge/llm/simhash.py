"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.operators.graph import connected_components
from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table

#: A posting list with more fingerprints than this is split by two further bytes.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, lower-cased in A-Z; a text without words gives 0.

    A bit is set if it is set in more than half of the shingles' XXH64 values
    (seed 42). A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), ">u8")
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text: str = "text",
                     name: str = "fingerprint_bits") -> DataFrame:
    """Replace the text column by the text's fingerprint as a signed 64-bit number."""
    kept = docs.drop(name, text).columns
    schema = T.StructType([*docs.select(kept).schema.fields, T.StructField(name, T.LongType(), False)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(text)], np.uint64)
            yield batch.select(kept).append_column(name, pa.array(found.view(np.int64)))

    return docs.select(*kept, text).mapInArrow(add, schema)


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` (up to 3) bits.

    An inverted index over byte positions with count filtering: fingerprints
    that differ in k bits share at least ``8 - k`` of their eight bytes by
    position, so a pair is tallied, kept from ``8 - max_bits`` shared bytes on,
    and then verified bit by bit.

    The lists of single bytes would each hold one fingerprint in 256. The index
    therefore lists sets of three positions: of the eight triples inside the
    two halves, every pair with five shared bytes shares one whole. Crowded
    lists, as of thousands of near copies, are split by two more shared bytes,
    so they never meet as one group; no list is capped.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")

    def byte(at: int) -> Column:
        return F.shiftrightunsigned("fp", 8 * at).bitwiseAND(255)

    def key(at: tuple[int, ...]) -> Column:
        return F.xxhash64(F.lit(str(at)), *map(byte, at))

    triples = [t for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for t in combinations(half, 3)]
    finer = [F.array(*[key(t + more) for more in combinations(sorted({*range(8)} - {*t}), 2)]) for t in triples]
    coarse = prints.select("fp", F.posexplode(F.array(*map(key, triples))).alias("triple", "list"))
    sizes = coarse.groupBy("list").count().filter("count > 1")
    listed = coarse.join(sizes, "list").select(
        "fp", F.explode(F.when(F.col("count") > CROWDED, F.element_at(F.array(*finer), F.col("triple") + 1))
                        .otherwise(F.array("list"))).alias("list"))
    left, right = listed.withColumnRenamed("fp", "a"), listed.withColumnRenamed("fp", "b")
    change = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftrightunsigned(change, 8 * i).bitwiseAND(255) == 0).cast("int") for i in range(8))
    return (left.join(right, "list").filter(F.col("a") < F.col("b"))
            .filter(shared >= 8 - max_bits).filter(F.bit_count(change) <= max_bits)
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest id reachable over links of at most ``max_bits`` bits.

    Returns ``(id_col, fingerprint, component_id)``, one row per input row.
    Copies with one fingerprint count as a single node, however many there
    are. Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any other. Rows with a null id keep their fingerprint; their
    component is that of the rows they match, or null if no such row has an id.
    """
    prints = cut_lineage(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")),
                                          shingle_words, name="fp"))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("id")))
    groups = connected_components(close_fingerprints(nodes, max_bits))
    labelled = nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        "fp", "id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    answers = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(answers, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id, with all its columns.

    Rows that share an id are different documents if their texts differ, as
    sources may use the same ids; of equal rows one stays. Rows without an id
    cannot be told apart by it and all stay.
    """
    rows = docs.filter(F.col(id_col).isNotNull()).withColumn("_row", F.struct(id_col, F.xxhash64(text)))
    groups = near_duplicate_groups(rows, "_row", text, shingle_words, max_bits)
    first = groups.filter(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return (rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
            .unionByName(docs.filter(F.col(id_col).isNull())))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
