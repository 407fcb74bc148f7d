"""Conversations from messages that quote each other, as in mail and forums.

Lines that start with ``>`` quote an earlier message, one level per sign.  A
reply has the lines of the message that it answers one level deeper.  So its
quotes are normalised, hashed and looked up among the lines that earlier
messages of the conversation have one level higher: first all lines of a level
together with the quotes below them, which tells apart messages that say the
same, then line by line.  Every conversation becomes a tree, which is returned
in reading order without its quotes.

Only DataFrame operations are used, and rows meet by conversation and line, so
a long conversation is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stationcast.llm.tables import stored

#: Quote signs at the start of a line, with the spaces between and after them.
QUOTE_SIGNS = r"^(?:[ \t]*>)+[ \t]?"
#: Kinds of passages: all lines of a level with the quotes below them, a line with those quotes, a line alone.
WHOLE, LINE_ABOVE_QUOTES, LINE = 0, 1, 2
#: Earlier messages are searched in blocks of so many turns, so a line that a long conversation repeats is not gathered in one task.
BLOCK_TURNS = 256


def normalised(line: Column) -> Column:
    """A line without quote signs and case, its white space reduced to single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_SIGNS, "")), r"\s+", " "))


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_SIGNS, 0), r"[^>]", ""))


def own_text(text: Column) -> Column:
    """A message without the lines it quotes, trimmed; empty for null."""
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: quote_level(line) == 0)
    return F.coalesce(F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", ""), F.lit(""))


def passages(messages: DataFrame) -> DataFrame:
    """What each message says at each quote level: ``(conv_id, turn, level, kind, passage)``, passages as hashes."""
    lines = F.transform(F.split("text", r"\r?\n"), lambda x: F.struct(quote_level(x).alias("level"), normalised(x).alias("words")))
    lines = messages.select("conv_id", "turn", F.filter(lines, lambda x: x["words"] != "").alias("lines")).filter("size(lines) > 0")
    levels = F.sequence(F.lit(0), F.array_max("lines.level") + 1)

    def said_at(level: Column) -> Column:
        return F.md5(F.array_join(F.filter("lines", lambda x: x["level"] == level)["words"], "\n"))

    def passage(level: Column, kind: int, *words: Column) -> Column:
        return F.struct(level.alias("level"), F.lit(kind).alias("kind"), F.md5(F.concat(*words)).alias("passage"))

    said = lines.select("*", F.transform(levels, said_at).alias("said"))
    present = F.array_distinct("lines.level")
    quoting = F.filter("lines", lambda x: F.array_contains(present, x["level"] + 1))
    found = F.concat(
        F.transform(present, lambda level: passage(level, WHOLE, F.get("said", level), F.get("said", level + 1))),
        F.transform(quoting, lambda x: passage(x["level"], LINE_ABOVE_QUOTES, x["words"], F.get("said", x["level"] + 1))),
        F.transform("lines", lambda x: passage(x["level"], LINE, x["words"])),
    )
    return said.select("conv_id", "turn", F.inline(found))


def latest_sources(found: DataFrame) -> DataFrame:
    """The latest earlier message with each quoted passage: ``(conv_id, turn, kind, level, direct, origin, sole)``.

    It has the passage one level higher.  For lines below the first level,
    the latest message that wrote them itself is given too, as not ``direct``.
    ``sole`` tells whether no other earlier message has the passage there.
    """
    level, none = F.col("level"), F.lit(None).cast("int")

    def role(at: Column, asking: Column, direct: bool) -> Column:
        return F.struct(at.alias("at"), asking.alias("asking"), F.lit(direct).alias("direct"))

    roles = F.array(
        role(level, none, True),
        F.when(level > 0, role(level - 1, level, True)),
        F.when((level > 1) & (F.col("kind") == LINE), role(F.lit(0), level, False)),
    )
    key = ["conv_id", "at", "kind", "passage"]
    block = F.floor(F.col("turn") / BLOCK_TURNS).alias("block")
    events = found.select("conv_id", "turn", "kind", "passage", block, F.inline(F.filter(roles, lambda x: x.isNotNull())))
    events = events.withColumn("source", F.when(F.col("asking").isNull(), F.col("turn")))
    events = stored(events, "quoted-passages")
    ends = [F.min("source").alias("first"), F.max("source").alias("last")]
    blocks = events.groupBy(*key, "block").agg(*ends)
    before = W.partitionBy(*key).orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = blocks.select(*key, "block", F.min("first").over(before).alias("first"), F.max("last").over(before).alias("last"))
    near = W.partitionBy(*key, "block").orderBy("turn").rangeBetween(W.unboundedPreceding, -1)
    asked = events.select("*", F.min("source").over(near).alias("near_first"), F.max("source").over(near).alias("near_last"))
    asked = asked.filter("asking is not null").join(blocks.filter("last is not null"), [*key, "block"], "left")
    origin, first = F.coalesce("near_last", "last"), F.coalesce("first", "near_first")
    asked = asked.select("conv_id", "turn", "kind", F.col("asking").alias("level"), "direct", origin.alias("origin"), (first == origin).alias("sole"))
    return asked.filter("origin is not null")


def replies(messages: DataFrame) -> DataFrame:
    """Which earlier message each message answers: ``(conv_id, turn, parent)`` where one is quoted.

    The first level at which an earlier message is found decides.  There, a
    message quoted as a whole comes first, then the one with most lines that
    only it can have given, then the one with most lines, then the latest.
    """
    found = latest_sources(passages(messages))
    whole = F.col("kind") == WHOLE
    sure = F.sum(F.when(F.col("sole") | (F.col("kind") == LINE_ABOVE_QUOTES), 1).otherwise(0)).alias("sure")
    votes = found.groupBy("conv_id", "turn", "direct", (-F.col("level")).alias("level"), whole.alias("whole"), "origin")
    votes = votes.agg(sure, F.count("*").alias("lines"))
    best = F.max(F.struct("direct", "level", "whole", "sure", "lines", "origin"))
    return votes.groupBy("conv_id", "turn").agg(best.alias("most")).select("conv_id", "turn", F.col("most.origin").alias("parent"))


def neighbours_in_order(messages: DataFrame) -> DataFrame:
    """Add ``earlier``, the message before with the same parent, and ``last_reply``, a message's latest reply."""
    family, block = F.coalesce(F.col("parent").cast("string"), F.lit("")), F.floor(F.col("turn") / BLOCK_TURNS)
    rows = messages.select("conv_id", "turn", "parent", family.alias("family"), block.alias("block"))
    blocks = rows.groupBy("conv_id", "family", "block").agg(F.max("turn").alias("last"))
    before = F.lag("last").over(W.partitionBy("conv_id", "family").orderBy("block"))
    near = F.lag("turn").over(W.partitionBy("conv_id", "family", "block").orderBy("turn"))
    rows = rows.withColumn("near", near).join(blocks.withColumn("last", before), ["conv_id", "family", "block"])
    latest = messages.dropna(subset=["parent"]).groupBy("conv_id", F.col("parent").alias("turn")).agg(F.max("turn").alias("last_reply"))
    rows = rows.select("conv_id", "turn", "parent", F.coalesce("near", "last").alias("earlier"))
    return rows.join(latest, ["conv_id", "turn"], "left")


def reading_order(messages: DataFrame) -> DataFrame:
    """Each message's ``depth`` below the start of its thread and ``position`` in its conversation, replies after their parent.

    A walk through the threads opens every message, visits its replies and
    closes it.  Each step knows the step before it, and what lies between;
    every round doubles that distance, so ``n`` messages take about log2 ``n``
    rounds over two rows for each.
    """
    opening, earlier, parent = F.col("turn") * 2, F.col("earlier") * 2 + 1, F.col("parent") * 2
    steps = F.array(
        F.struct(opening.alias("step"), F.coalesce(earlier, parent).alias("before")),
        F.struct((opening + 1).alias("step"), F.coalesce(F.col("last_reply") * 2 + 1, opening).alias("before")),
    )
    opens = F.pmod("before", F.lit(2)) == 0
    deeper = F.when(opens, 1).when(F.col("before").isNotNull(), -1).otherwise(0)
    walk = neighbours_in_order(messages).select("conv_id", F.inline(steps))
    walk = walk.select("*", F.when(opens, 1).otherwise(0).cast("long").alias("position"), deeper.cast("long").alias("depth"))
    walk = stored(walk, "reading-order")
    while (moving := walk.filter("before is not null")).limit(1).count():
        reached = walk.select(
            "conv_id", F.col("step").alias("before"), F.col("before").alias("further"), F.col("position").alias("p"), F.col("depth").alias("d")
        )
        moved = moving.join(reached, ["conv_id", "before"]).select(
            "conv_id", "step", F.col("further").alias("before"), (F.col("position") + F.col("p")).alias("position"), (F.col("depth") + F.col("d")).alias("depth")
        )
        walk = stored(walk.filter("before is null").unionByName(moved), "reading-order")
    return walk.filter("step % 2 = 0").select("conv_id", F.expr("step div 2").alias("turn"), "position", F.col("depth").cast("int").alias("depth"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``turn``, ``role``, ``parent``, ``depth``, ``position`` and ``text`` without quotes.

    ``position`` counts from 0 in reading order: every message comes before its
    replies, and these before the next message.  ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A message
    that quotes nothing known starts a thread (``parent`` is null, ``depth``
    0); one that only quotes keeps an empty text.  Rows without a conversation
    or turn are left out; of rows that repeat both, the one with the least text
    and role counts.  An empty table gives an empty result; other columns are ignored.
    """
    known = messages.dropna(subset=["conv_id", "turn"]).groupBy("conv_id", "turn")
    rows = known.agg(F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role")).alias("message"))
    rows = stored(rows.select("conv_id", "turn", "message.role", "message.text"), "messages")
    linked = rows.select("conv_id", "turn").join(replies(rows), ["conv_id", "turn"], "left")
    linked = stored(linked, "replies")
    found = rows.join(linked, ["conv_id", "turn"]).join(reading_order(linked), ["conv_id", "turn"])
    return found.select("conv_id", "turn", "role", "parent", "depth", "position", own_text(F.col("text")).alias("text"))
