"""Text quality by weak supervision: rules vote good, bad or nothing, and a label model weighs the votes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.words import Words, byte_hashes, sequence_hashes, slices
from tickforge.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_letters", "n_capitals", "n_stops", "n_shouts", "n_unspaced"]

SYMBOLS = b"#*$%&|<>"

#: Marks that end a sentence in scripts other than Latin, wherever they stand.
STOPS = "।॥。｡！？؟۔።։។။།…"

#: First and last character of the scripts that put no spaces between words.
UNSPACED = ["\u0e00\u0eff", "\u1000\u109f", "\u1780\u17ff", "\u3040\u30ff", "\u3400\u9fff"]


def _doubles(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of a text: how often its hash occurs in that text, and whether it is its first."""
    key = h + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    _, first, back, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(key), bool)
    leads[first] = True
    return n[back], leads


def _code(char: str) -> int:
    return int.from_bytes(char.encode(), "big")


def _other_scripts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the first bytes of sentence ends in other scripts, and of characters of scripts without spaces."""
    stops, unspaced = np.zeros(len(data), bool), np.zeros(len(data), bool)
    for lead, size in ((0xC0, 2), (0xE0, 3)):
        at = np.flatnonzero((data >= lead) & (data < (lead | 0x20 if size == 2 else 0xF0)))
        code = np.zeros(len(at), np.int64)
        for step in range(size):
            code = code << 8 | data[at + step]
        stops[at] = np.isin(code, [_code(c) for c in STOPS])
        for first, last in UNSPACED:
            unspaced[at] |= (code >= _code(first)) & (code <= _code(last))
    return stops, unspaced


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text, over whole texts; nulls count as empty."""
    w = Words(texts)
    data, n = w.data, len(w.start)
    within = np.flatnonzero(w.row[2:] == w.row[:-2]) if n > 2 else np.zeros(0, np.int64)
    windows = sequence_hashes(w.hashes(), within, within + 3)
    again = within[_doubles(w.row[within], windows)[0] > 1]
    repeated = np.zeros(n, bool)
    for step in range(3):
        repeated[again + step] = True

    breaks = data == ord("\n")
    edge = np.zeros(len(data) + 1, bool)
    edge[w.bounds] = True
    edge[1:][breaks] = True
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - breaks[ends - 1] if len(starts) else ends
    worded = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[worded], ends[worded]
    line_row = np.searchsorted(w.bounds, starts, side="right") - 1
    first_line = _doubles(line_row, byte_hashes(data, starts, ends))[1]

    def is_in(chars: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(chars)] = True
        return table[data]

    last = data[w.end - 1]
    capitals = is_in(bytes(range(65, 91)))
    stops, unspaced = _other_scripts(data)
    return {
        "n_words": np.diff(w.first),
        "word_chars": w.per_text(w.inside & ((data & 0xC0) != 0x80)),
        "n_symbols": w.per_text(is_in(SYMBOLS)),
        "n_dup_lines": np.bincount(line_row[~first_line], minlength=len(texts)),
        "n_repeat_words": w.per_text_of_words(repeated),
        "n_lines": np.bincount(line_row, minlength=len(texts)),
        "n_letters": w.per_text(capitals | is_in(bytes(range(97, 123)))),
        "n_capitals": w.per_text(capitals),
        "n_stops": w.per_text_of_words(np.isin(last, list(b".!?"))) + w.per_text(stops),
        "n_shouts": w.per_text_of_words(last == ord("!")),
        "n_unspaced": w.per_text(unspaced),
    }


def with_counts(docs: DataFrame, text: str = "text", name: str = "counts") -> DataFrame:
    """Add the counts of each text as one struct column, which replaces any column of that name."""
    docs = docs.drop(name)
    counts = T.StructType([T.StructField(c, T.LongType(), False) for c in COUNTS])
    schema = T.StructType([*docs.schema.fields, T.StructField(name, counts, False)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = text_counts(part.column(text))
                column = pa.StructArray.from_arrays([pa.array(found[c].astype(np.int64)) for c in COUNTS], COUNTS)
                yield part.append_column(name, column)

    return docs.mapInArrow(add, schema)


def base_failed(c: Column) -> Column:
    """Texts that no vote can save: under 50 words, or over half of the words in repeated three-word windows."""
    return (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])


def votes(c: Column) -> list[Column]:
    """The rules. Each votes 1 (good), -1 (bad) or 0 (abstains) on the counts of one text.

    All but the first know one defect: they vote bad where it shows and
    abstain elsewhere, as a text free of one defect may have another. The
    first knows prose: almost no markup symbols, and words that end sentences
    about as often as people write them. Word lengths say nothing about a text
    mostly in a script without spaces.
    """
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(c[part].cast("double"), c[whole]), F.lit(0.0))

    def defect(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    symbols, stops, length = share("n_symbols", "word_chars"), share("n_stops", "n_words"), share("word_chars", "n_words")
    return [
        F.when((symbols < 0.01) & (stops >= 0.01) & (stops <= 0.4), 1).otherwise(0),
        defect(symbols >= 0.05),
        defect(share("n_repeat_words", "n_words") >= 0.3),
        defect(share("n_dup_lines", "n_lines") >= 0.5),
        defect(share("n_capitals", "n_letters") >= 0.5),
        defect(share("n_shouts", "n_words") >= 0.2),
        defect(((length < 2) | (length > 15)) & (2 * c["n_unspaced"] < c["word_chars"])),
        defect((c["n_words"] > 200) & (c["n_stops"] == 0)),
    ]


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation for rules that vote independently given the true class.

    ``patterns``: one row of votes for each distinct combination; ``counts``:
    the number of texts with it. Estimates the share of good texts and how
    often each rule votes bad, nothing and good on texts of either class, which
    is its accuracy. It starts from the texts without a bad vote as the good
    ones. Twenty imagined texts, half of them bad, keep the rates off zero, so
    a corpus without bad texts does not split its good ones. Returns the prior
    log-odds and a table ``(rule, 3)`` of the log-odds that each vote adds.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    is_good = counts * np.where((patterns == -1).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        is_bad = counts - is_good
        prior = np.log((is_good.sum() + 10) / (is_bad.sum() + 10))
        good = np.einsum("p,prv->rv", is_good, cast) + np.array([0.2, 4.9, 4.9])
        bad = np.einsum("p,prv->rv", is_bad, cast) + np.array([4.0, 4.0, 2.0])
        weights = np.log(good / good.sum(1, keepdims=True)) - np.log(bad / bad.sum(1, keepdims=True))
        is_good = counts / (1 + np.exp(-prior - np.einsum("prv,rv->p", cast, weights)))
    return float(prior), weights


def judge_quality(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``counts``, ``votes``, ``p_good``, ``base_failed`` and ``kept`` to every document.

    The label model is fitted on the vote combinations of all documents with
    words; there are at most ``3 ** rules`` combinations, so the
    driver holds a table whose size does not depend on the corpus. The texts
    are then read again and scored, without a join or shuffle, so ids may be
    null or repeated. A document is kept when it passes the base rules and is
    good with probability ``least`` or more. Null, empty and blank texts fail.
    An empty table gives an empty result. Columns of ``docs`` with one of the
    added names are replaced.
    """
    counted = with_counts(docs.select(text), text)
    c = F.col("counts")
    cast = counted.filter(c["n_words"] > 0).select(F.array(*votes(c)).alias("votes"))
    seen = cast.groupBy("votes").count().orderBy("votes").collect()
    n_rules = len(votes(c))
    patterns = np.array([r["votes"] for r in seen] or [[0] * n_rules])
    prior, weights = fit_label_model(patterns, np.array([r["count"] for r in seen] or [0], float))

    judged = with_counts(docs.drop("votes", "p_good", "base_failed", "kept"), text)
    judged = judged.withColumn("votes", F.array(*votes(c)))
    odds = F.lit(prior)
    for i, added in enumerate(weights.tolist()):
        odds += F.element_at(F.array(*map(F.lit, added)), F.col("votes")[i] + 2)
    return (judged.withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("base_failed", base_failed(c))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[F.col("counts")[c].alias(c) for c in COUNTS[:5]],
                         "base_failed", "kept", "p_good", "votes")
