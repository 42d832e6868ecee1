"""Passages that repeat across documents, found with a sparse suffix array."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.words import Words, sequence_hashes, slices
from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table

WORD = re.compile(rb"[^ \t\n\x0b\x0c\r]+")

SPANS = "array<struct<start: int, end: int>>"


def sparse_suffixes(docs: DataFrame, min_words: int, prefix: int) -> DataFrame:
    """The suffixes of each text at its minimiser positions.

    Of all prefixes of ``prefix`` words inside a window of ``min_words``, the
    one with the smallest hash is retained. Equal windows retain the same, so
    any passage of ``min_words`` that two texts share starts a retained suffix
    in both. Expects ``(id, doc, text)`` and returns, for each suffix, ``key``
    (hash of its first words), the windows that chose it as ``first`` to
    ``last`` (word numbers of their starts), and ``run``, a hash of all words
    that these windows cover.
    """
    width = min_words - prefix + 1
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL(
        "doc long, key long, run long, first int, last int").fields])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            w = Words(part.column("text"))
            if len(w.start) < min_words:
                continue
            words = w.hashes()
            at = np.arange(len(words) - prefix + 1)
            prefixes = sequence_hashes(words, at, at + prefix)
            whole = w.row[:len(words) - min_words + 1] == w.row[min_words - 1:]
            starts = np.flatnonzero(whole)
            chosen = starts + np.lib.stride_tricks.sliding_window_view(prefixes, width).argmin(axis=1)[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (w.row[starts[1:]] != w.row[starts[:-1]])
            first = starts[new]
            last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else first
            row = w.row[first]
            run = sequence_hashes(words, first, last + min_words)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(row)), part.column("doc").take(pa.array(row)),
                pa.array(prefixes[chosen[new]].view(np.int64)), pa.array(run.view(np.int64)),
                pa.array((first - w.first[row]).astype(np.int32)), pa.array((last - w.first[row]).astype(np.int32))],
                [f.name for f in schema.fields])

    return docs.select("id", "doc", "text").mapInArrow(suffixes, schema)


def compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """Sort all suffixes by content and keep those whose neighbour starts with the same words.

    ``source`` is the first document with the same words in all windows of the
    suffix, where that is another one. Where all neighbours have the same words
    in all windows, the first document's own suffix has nothing left to match
    and goes. The sort deals rows out by range over content and document, so a
    passage in very many documents spreads over many tasks. The outermost
    suffixes of a task, whose neighbours may lie in another task, are kept, and
    their ``source`` is left open for the extension to find.
    """
    order = ["key", "run", "id", "doc", "first"]
    kind = suffixes.schema["id"].dataType
    schema = T.StructType([suffixes.schema["id"], *T.StructType.fromDDL("doc long, first int, last int").fields,
                           T.StructField("source", kind), T.StructField("copied", T.BooleanType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        key, run, doc = (rows[c].to_numpy() for c in ("key", "run", "doc"))
        same = np.concatenate([[True], key[1:] == key[:-1], [True]])
        new = np.concatenate([[True], (run[1:] != run[:-1]) | ~same[1:-1]])
        leader = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        group = np.cumsum(~same[:-1])
        mixed = np.bincount(group, np.append(False, run[1:] != run[:-1]) & same[:-1]) > 0
        mixed[[0, -1]] = True
        keep = np.flatnonzero((same[:-1] | same[1:]) & (mixed[group] | (doc[leader] != doc)))
        found = rows.select(["id", "doc", "first", "last"]).take(pa.array(keep))
        found = found.append_column("source", rows["id"].take(pa.array(leader[keep])))
        found = found.append_column("copied", pa.array(doc[leader[keep]] != doc[keep]))
        yield from found.to_batches(max_chunksize=100_000)

    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema)


def extend_matches(docs: DataFrame, open_ends: DataFrame, min_words: int) -> DataFrame:
    """Extend matching suffixes to the left and right as far as any earlier document goes along.

    A suffix may match one document further to the left and another further to
    the right, so it is not extended against one neighbour: every window of
    ``min_words`` around it is looked up by a 128-bit hash, and the first
    document that has the window is its source. Overlapping windows join into
    one passage later. Returns ``(doc, start, end, source)``.
    """
    ranges = open_ends.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("doc long, a long, b long, start int").fields])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            w = Words(part.column("text"))
            lists = part.column("ranges")
            bounds = lists.flatten()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            first, last = (bounds.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            n = last - first + 1
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row, start = np.repeat(row, n), np.repeat(first, n) + step
            at, words = start + w.first[row], w.hashes()
            a = sequence_hashes(words, at, at + min_words)
            b = sequence_hashes(words ^ (words >> np.uint64(29)), at, at + min_words)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(row)), part.column("doc").take(pa.array(row)),
                pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(start.astype(np.int32))],
                [f.name for f in schema.fields])

    found = cut_lineage(docs.join(ranges, "doc")
                        .select("id", "doc", "text", "ranges").mapInArrow(windows, schema))
    first = found.groupBy("a", "b").agg(F.min(F.struct("id", "doc")).alias("of"))
    return (found.join(first, ["a", "b"]).filter(F.col("doc") != F.col("of.doc"))
            .select("doc", "start", (F.col("start") + min_words).alias("end"), F.col("of.id").alias("source")))


def merge_spans(rows: DataFrame) -> DataFrame:
    """Join the overlapping and touching ranges of each row's ``ranges`` into ``spans`` and count their words."""
    schema = T.StructType([*rows.drop("ranges").schema.fields,
                           *T.StructType.fromDDL(f"spans {SPANS}, n_repeated long").fields])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, counts = [], []
            for ranges in batch.column("ranges"):
                start, end = (ranges.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                ends = reach[np.append(new[1:], len(start)) - 1]
                spans.append([{"start": a, "end": b} for a, b in zip(start[new].tolist(), ends.tolist())])
                counts.append(int((ends - start[new]).sum()))
            yield (batch.drop_columns(["ranges"]).append_column("spans", pa.array(spans, kind))
                   .append_column("n_repeated", pa.array(counts, pa.int64())))

    return rows.mapInArrow(merge, schema)


def _named(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(id, doc, text)``, where ``doc`` tells documents apart even if they share an id or have none."""
    text_col = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias("id"), F.xxhash64(key, text_col).alias("doc"), text_col.alias("text"))


def _repeats(named: DataFrame, min_words: int, prefix: int) -> DataFrame:
    matched = cut_lineage(compare_neighbours(sparse_suffixes(named, min_words, prefix)))
    whole = matched.filter("copied").select("doc", F.col("first").alias("start"),
                                            (F.col("last") + min_words).alias("end"), "source")
    parts = extend_matches(named, matched.filter("not copied"), min_words)
    grouped = whole.unionByName(parts).groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges"), F.sort_array(F.collect_set("source")).alias("found_in"))
    return merge_spans(grouped)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50,
                      prefix: int = 20) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    Words are runs without ASCII white space and must match exactly. The
    document with the smallest key is the first; its own copy is not reported.
    Repeats inside one document do not count, nor do rows that are equal in key
    and text. Returns one row for each document with such passages: ``key``,
    ``spans`` (word numbers ``[start, end)``), ``n_repeated`` (words in them) and
    ``found_in`` (keys of the first documents that hold the passages). Null and
    short texts have none. A null key sorts first.
    """
    named = _named(docs, key, text)
    found = _repeats(named, min_words, prefix)
    return found.join(named.select("id", "doc").distinct(), "doc").select(
        F.col("id").alias(key), "spans", "n_repeated", "found_in")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50,
                   prefix: int = 20) -> DataFrame:
    """Cut from every text the passages that an earlier document holds (see :func:`repeated_passages`).

    Returns all rows and columns of ``docs``. Texts without repeats stay as
    they are; a text that is one repeat as a whole becomes empty.
    """
    spans = _repeats(_named(docs, key, text), min_words, prefix).select(F.col("doc").alias("_doc"), "spans")
    spans = spans.withColumnRenamed("spans", "_spans")
    marked = docs.withColumn("_key", F.xxhash64(key, F.coalesce(F.col(text), F.lit(""))))
    marked = marked.join(spans, F.col("_key") == F.col("_doc"), "left").drop("_key", "_doc")
    at = docs.columns.index(text)

    def cut(content: str, spans: list[dict]) -> str:
        raw = content.encode()
        starts = [m.start() for m in WORD.finditer(raw)] + [len(raw)]
        kept, done = [], 0
        for span in spans:
            kept.append(raw[done:starts[span["start"]]])
            done = starts[span["end"]]
        return b"".join([*kept, raw[done:]]).decode()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut(t.as_py(), s.as_py()) if s.is_valid else t.as_py()
                     for t, s in zip(batch.column(text), batch.column("_spans"))]
            yield batch.drop_columns(["_spans"]).set_column(at, text, pa.array(texts, batch.column(text).type))

    return marked.mapInArrow(apply, docs.schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that repeat across all documents."""
    return repeated_passages(read_table(spark, root, "documents"))
