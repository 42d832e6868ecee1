"""Turn the raw documents of a data folder into a mixed, clean training corpus.

Each stage works on all documents that the stage before it kept. All but the
last return the columns of ``documents``; the last returns one row per copy of
a document, in the order in which to train on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.benchmark_overlap import WORD, find_benchmark_passages
from tickforge.llm.mixing import mix_sources
from tickforge.llm.quality import judge_quality
from tickforge.llm.repeats import remove_repeats
from tickforge.llm.simhash import keep_one_per_group
from tickforge.session import cut_lineage
from tickforge.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at three bits or fewer."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents with nothing left."""
    return (remove_repeats(docs, min_words=50).filter(F.col("text").rlike(r"[^ \t\n\x0b\f\r]"))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten words in a row from a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark").filter(F.regexp_count("text", F.lit(WORD.pattern)) >= 10)
    found = find_benchmark_passages(docs, items)
    return found.filter(F.col("overlap")["n_hit"] == 0).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source weighs the square root of its characters, in shuffled order."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
