"""Passages of benchmark questions and answers inside documents."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.sources.tables import read_table

#: Bytes of words: digits, letters and everything outside ASCII. Capitals are lower-cased, the rest is a gap.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("n_hit", T.LongType(), False),
    T.StructField("item_ids", T.ArrayType(T.StringType(), False), False),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType(), False),
                                                     T.StructField("end", T.IntegerType(), False)]), False), False),
])


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as they are compared."""
    return (text or "").encode().translate(FOLD).split()


def line_of(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte of UTF-8."""
    return f" {b' '.join(words).decode('latin-1')} "


def windows(items: list[tuple[str, str | None]], size: int) -> dict[str, tuple[int, list[str]]]:
    """Each window of ``size`` item words, as text between spaces: its word count and the items that have it."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            run = words[i:i + size]
            held = found.setdefault(line_of(run), (len(run), []))[1]
            if item not in held[-1:]:
                held.append(item)
    return found


@lru_cache(maxsize=1)
def _automaton(digest: str, patterns) -> ahocorasick.Automaton:
    """The automaton over all windows, built once in each Python worker."""
    automaton = ahocorasick.Automaton()
    for pattern, found in patterns.value.items():
        automaton.add_word(pattern, found)
    automaton.make_automaton()
    return automaton


def _search(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    words = normal_words(text)
    line = line_of(words)
    hits = [(end, *found) for end, found in automaton.iter(line)] if len(automaton) else []
    if not hits:
        return {"n_words": len(words), "n_hit": 0, "item_ids": [], "spans": []}
    after = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)  # the gap behind word i is after[i + 1]
    change = np.zeros(len(words) + 1, np.int64)
    items: set[str] = set()
    for end, n, held in hits:
        last = int(np.searchsorted(after, end))
        change[last - n] += 1
        change[last] -= 1
        items.update(held)
    hit = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
    edges = np.diff(hit)
    places = [m.span() for m in WORD.finditer(text)]
    spans = [{"start": places[a][0], "end": places[b - 1][1]}
             for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())]
    return {"n_words": len(words), "n_hit": int(hit.sum()), "item_ids": sorted(items), "spans": spans}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                            name: str = "overlap", max_benchmark_chars: int = 200_000_000) -> DataFrame:
    """Add what each document shares with the items ``(item_id, text)`` of a benchmark.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in
    A-Z. A document word is hit if it lies in an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item. All windows form
    one Aho-Corasick automaton, which reads each text once. The added struct
    column ``overlap`` (an existing one is replaced) holds ``n_words``,
    ``n_hit``, ``item_ids`` (of the items found, sorted) and ``spans``, the hit
    passages as character offsets ``[start, end)`` in the original text.

    Every worker holds the benchmark, whose size does not follow the corpus;
    one over ``max_benchmark_chars`` raises an error before anything is sent.
    Null and empty texts, and items without words, match nothing.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > max_benchmark_chars:
        raise ValueError(f"the benchmark has {chars} characters, more than {max_benchmark_chars}")
    items = [tuple(r) for r in benchmark.select(F.col("item_id").cast("string"), "text").orderBy("item_id", "text").collect()]
    patterns = windows([(i or "", t) for i, t in items], window)
    digest = hashlib.sha256(repr((window, items)).encode()).hexdigest()
    sent = spark.sparkContext.broadcast(patterns)
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, FOUND, False)])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(digest, sent)
        for batch in batches:
            found = [_search(t.as_py(), automaton) for t in batch.column(text)]
            yield batch.append_column(name, pa.array(found, kind))

    return docs.mapInArrow(search, schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it repeats passages of ten words from benchmark items."""
    found = find_benchmark_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                                    read_table(spark, root, "benchmark"))
    o = F.col("overlap")
    return found.select("doc_id", o["n_words"].alias("n_words"), o["n_hit"].alias("n_hit"),
                        F.size(o["item_ids"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(o["item_ids"], ","), 256).alias("items_sha256"),
                        (o["n_hit"] > 0).alias("contaminated"), o["spans"].alias("spans"))
