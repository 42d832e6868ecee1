"""Shared beginnings of conversations as a trie, for reusing computed prefixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.ordinal import cumulative_sums, rank_in_group
from tickforge.session import cut_lineage

#: Turns in one block of columns. Longer conversations continue in further blocks.
BLOCK = 8
#: Blocks of a conversation that are chained inside one window.
RUN = 4096

NODE = ["high", "low"]


def encode_turns(turns: DataFrame) -> DataFrame:
    """Replace role and text of ``(conv_id, turn, role, text)`` by a 128-bit id (``high``, ``low``) and ``n_words``.

    Equal turns get equal ids. Null roles and texts are empty.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    return turns.select("conv_id", "turn", F.xxhash64(*said).alias("high"), F.xxhash64(F.lit(1), *said).alias("low"),
                        F.regexp_count(said[1], F.lit(r"[^ \t\n\x0b\f\r]+")).alias("n_words"))


def number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` from 1 in its conversation: by ``turn``, null first, then by id."""
    return rank_in_group(turns, ["conv_id"], ["turn", *NODE, "n_words"], "position")


def blocks_of_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations as rows of ``BLOCK`` turns in columns ``high1, low1, words1, high2, ...``.

    ``high`` and ``low`` are the node that the blocks before reach. A node is
    the exclusive or of its turns' ids, each mixed with its position, so a
    block can start anywhere in a long conversation.
    """
    placed = number_turns(turns).select(
        "conv_id", ((F.col("position") - 1) / BLOCK).cast("long").alias("block"),
        ((F.col("position") - 1) % BLOCK).alias("slot"), "n_words",
        F.xxhash64("position", *NODE).alias("high"), F.xxhash64("position", F.lit(1), *NODE).alias("low"))
    silent = conversations.select("conv_id", F.lit(0).cast("long").alias("block"))
    run = F.floor(F.col("block") / RUN).alias("run")
    cells = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{name}{i + 1}")
             for i in range(BLOCK) for c, name in (("high", "high"), ("low", "low"), ("n_words", "words"))]
    blocks = (placed.unionByName(silent, allowMissingColumns=True).withColumn("run", run).repartition("conv_id", "run")
              .groupBy("conv_id", "run", "block").agg(*cells, *[F.bit_xor(c).alias(f"all_{c}") for c in NODE]))
    before = Window.partitionBy("conv_id", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut_lineage(blocks.select("*", *[F.bit_xor(f"all_{c}").over(before).alias(c) for c in NODE]))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (blocks.groupBy("conv_id", "run").agg(*[F.bit_xor(f"all_{c}").alias(c) for c in NODE])
            .select("conv_id", "run", *[F.bit_xor(c).over(earlier).alias(f"run_{c}") for c in NODE]).filter("run > 0"))
    return (blocks.join(runs, ["conv_id", "run"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).bitwiseXOR(F.coalesce(f"run_{c}", F.lit(0))) for c in NODE})
            .drop("run", *[f"run_{c}" for c in NODE]))


def over_prefixes(blocks: DataFrame, measures: str) -> DataFrame:
    """Aggregate the conversations of every prefix: one row per node with its parent, depth and ``measures``.

    A ROLLUP over the turns' columns gives the prefixes of all lengths
    together; those that reach beyond a conversation's end are left out.
    """
    turns = ", ".join(f"(high{i}, low{i})" for i in range(1, BLOCK + 1))
    ids = ", ".join(f"high{i}, low{i}" for i in range(1, BLOCK + 1))
    words = ", ".join(f"max(words{i}) words{i}" for i in range(1, BLOCK + 1))
    found = blocks.sparkSession.sql(
        f"SELECT block, high, low, {ids}, grouping_id() gid, {words}, {measures} FROM {{blocks}} "
        f"GROUP BY block, high, low, ROLLUP ({turns})", blocks=blocks)
    level = F.lit(BLOCK) - (F.bit_count("gid") / 2).cast("int")

    def node(name: str, upto: Column) -> Column:
        turn = [F.when(upto >= i, F.col(f"{name}{i}")).otherwise(0) for i in range(1, BLOCK + 1)]
        out = F.col(name)
        for t in turn:
            out = out.bitwiseXOR(t)
        return out

    def last(name: str) -> Column:
        return F.element_at(F.array(*[F.col(f"{name}{i}") for i in range(1, BLOCK + 1)]), F.greatest("level", F.lit(1)))

    kept = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last("high").isNotNull())
    inside = F.col("level") > 0
    names = [m.rsplit(" ", 1)[1] for m in measures.split(", ")]
    return found.withColumn("level", level).filter(kept).select(
        *[node(c, F.col("level")).alias(c) for c in NODE],
        *[F.when(inside, node(c, F.col("level") - 1)).alias(f"parent_{c}") for c in NODE],
        (F.col("block") * BLOCK + F.col("level")).alias("depth"),
        F.when(inside, last("words")).otherwise(0).cast("long").alias("n_words"), *names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' beginnings, from encoded turns ``(conv_id, turn, high, low, n_words)``.

    Each distinct sequence of first turns is a node; the root has none.
    ``conversations`` may list further ids, whose conversations have no turns.
    Returns two tables. Nodes: id (``high``, ``low``), ``depth``, ``conv_id``
    (smallest member), ``parent_conv_id`` (that of the parent, null at the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    in the subtree) and ``saved_tokens``: over the subtree, the words of each
    node's last turn once for every member but the first. Ends: the node
    (``high``, ``low``) at which each ``conv_id`` ends.

    Subtrees are summed without walking the tree: each node belongs to the
    smallest conversation that reaches it, so a subtree holds the nodes of all
    its members, less those that its own conversation has further up.

    Turns with equal numbers are ordered by id and repeated rows are turns of
    their own. Rows without a ``conv_id`` are left out. No conversations give
    no nodes.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    ids = (turns if conversations is None else conversations.filter("conv_id IS NOT NULL")).select("conv_id").distinct()
    blocks = cut_lineage(blocks_of_turns(turns, ids))
    nodes = over_prefixes(blocks, "min(conv_id) conv_id, count(1) n_convs")
    nodes = cut_lineage(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_words")))
    children = nodes.filter("depth > 0").groupBy(*[F.col(f"parent_{c}").alias(c) for c in NODE]).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("own_saved"),
                                       F.sum((F.col("n_children") == 0).cast("long")).alias("own_leaves"))
    members = over_prefixes(blocks.join(own, "conv_id", "left"), "sum(own_saved) below_saved, sum(own_leaves) n_leaves")
    above = cumulative_sums(nodes, ["conv_id"], ["depth"], ["saved"], "upto_")
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    trie = (above.join(members.select(*NODE, "below_saved", "n_leaves"), NODE)
            .join(parents, [f"parent_{c}" for c in NODE], "left")
            .select(*NODE, "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
                    (F.coalesce("below_saved", F.lit(0)) - F.col("upto_saved") + F.col("saved")).alias("saved_tokens")))
    ends = blocks.groupBy("conv_id").agg(*[F.coalesce(F.bit_xor(f"all_{c}"), F.lit(0)).alias(c) for c in NODE])
    return trie, ends


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids meet in runs of neighbouring values, so that no row holds more than
    ``RUN`` of them, and the runs are hashed one after the other.
    """
    runs = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / RUN).alias("run"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
                 .alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if (high, low) == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256(ids.encode())
            yield rows_of(done)
        if state:
            yield rows_of([(*node, state.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)],
                                          names=[*NODE, "ends_sha256"])

    return (runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
            .mapInArrow(digest, "high long, low long, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end there, without node ids."""
    nodes, ends = prefix_trie(turns, conversations)
    return (nodes.join(digest_of_ends(ends), NODE, "left")
            .fillna(hashlib.sha256(b"").hexdigest(), ["ends_sha256"]).drop(*NODE))
