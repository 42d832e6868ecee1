"""Format conversations as training text that reads back to exactly the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, so no control string remains; see :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    r"""Take one backslash from between ``<`` and ``|`` where there is one."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def render(turns: Column) -> Column:
    """The segments of a conversation as ``(text, loss)``: assistant texts carry the loss, all markup does not.

    Each turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
    with a line break.
    """
    def segments(t: Column) -> Column:
        return F.array(F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                       F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    return F.flatten(F.transform(turns, segments))


def joined(segments: Column) -> Column:
    """The formatted text of rendered segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """Read turns ``(role, text)`` back from formatted text, unescaped.

    A turn starts after each start mark; its role ends at the first line break
    and its text at the first end mark. What does not fit the grammar shows as
    turns that differ from the source.
    """
    def turn(part: Column) -> Column:
        body = F.substring_index(part, END, 1)
        role = F.substring_index(body, "\n", 1)
        text = body.substr(F.length(role) + 2, F.length(body))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of a table ``(conv_id, turn, role, text)``, formatted and checked.

    The turns are rendered as they are and read back with the parser. A
    conversation that does not come back identical holds control strings in its
    texts or roles; these are escaped and the round trip is repeated, after
    which it always holds, as an escaped text has no control string and the
    parser undoes exactly one escape.

    Returns ``conv_id``, ``turns`` (source, in order), ``segments`` (text and
    loss flag), ``formatted``, ``escaped`` and ``read_back``, the turns parsed
    from ``formatted``. Turns sort by ``turn``, then role and text, so ties and
    repeated rows have one order; null turns come first. Null roles and texts
    are empty. Line breaks in a role become spaces. Rows with a null
    ``conv_id`` form one conversation. A conversation is the unit of output, so
    its turns meet in one row. Other columns are ignored.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), "\n", " ")
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    plain = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    chats = chats.withColumn("turns", plain)
    tried = chats.withColumn("segments", render(F.col("turns")))
    tried = tried.withColumn("escaped", ~(parse(joined(F.col("segments"))) == F.col("turns")))
    return (tried.withColumn("segments", F.when(F.col("escaped"), render(safe)).otherwise(F.col("segments")))
            .withColumn("formatted", joined(F.col("segments")))
            .withColumn("read_back", parse(F.col("formatted"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text and its loss mask alone."""
    said = F.array_join(F.transform("read_back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (format_conversations(turns).withColumn("_loss", loss)
            .select("conv_id", F.size("read_back").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "escaped"))
