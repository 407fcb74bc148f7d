"""Repair of conversations: the cheapest edits that make them alternate between user and assistant.

A conversation should open with at most one system message and then alternate,
ending with the assistant.  Messages without content and repeated ones must go,
and messages that break off should.  Keeping, changing the role, deleting and
inserting span a lattice of messages by last role.  Two Dijkstra searches, from
its start and its end, meet in the middle; all crossings of least cost are
finished, and the one with the least audit string wins.

Long conversations are cut into blocks of messages.  Each block is searched
for every role before and after it, in any task, and a conversation then only
chains its blocks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stationcast.llm.tables import stored

WHITE = " \t\n\x0b\x0c\r"
BLOCK_MESSAGES = 256

#: The role of the last message so far.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: A message is one character to the search: its role's initial, ``-`` for other roles, in capitals (``_``) if it breaks off.
MUST_GO, BROKEN_OFF = "x", "SUA_"
RENAME, DELETE, INSERT, BREAK = 1, 2, 5, 5

Node = tuple[int, int]
Steps = Iterator[tuple[str, int, Node]]

PATHS = "array<struct<start:int,end:int,cost:long,audit:string>>"
CHAINED = "struct<cost:long,parts:array<struct<block:long,start:int,codes:string,audit:string>>>"
EDITS = "array<struct<step:int,message:int,role:string>>"


def edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a message after ``state``: initial, cost and the state after it."""
    yield "D", DELETE, state
    if code == MUST_GO:
        return
    extra = BREAK if code in BROKEN_OFF else 0
    own = KEPT.get(code.lower())
    if own == NEXT[state] or (own == SYSTEM and state == EMPTY):
        yield "K", extra, own
    if own != NEXT[state]:
        yield "R", RENAME + extra, NEXT[state]


class Lattice:
    """Nodes are pairs of messages passed and last role.  Only the last block ends with insertions, so that audits of
    equally many messages never begin one another."""

    def __init__(self, codes: str, last: bool) -> None:
        self.codes, self.last = codes, last

    def onward(self, node: Node) -> Steps:
        passed, state = node
        if passed < len(self.codes):
            for initial, cost, after in edits(self.codes[passed], state):
                yield initial, cost, (passed + 1, after)
        if passed < len(self.codes) or self.last:
            yield "I", INSERT, (passed, NEXT[state])

    def back(self, node: Node) -> Steps:
        passed, state = node
        for before in range(4):
            if passed:
                for initial, cost, after in edits(self.codes[passed - 1], before):
                    if after == state:
                        yield initial, cost, (passed - 1, before)
            if NEXT[before] == state and (passed < len(self.codes) or self.last):
                yield "I", INSERT, (passed, before)

    def least(self, start: int, end: int) -> tuple[int, str] | None:
        """Cost and audit of the best way from one role to the other; of equal costs the least audit."""
        # Free edits pass a message, so nodes of equal cost are settled in the direction of the search.
        heaps = [[(0, 0, "", (0, start))], [(0, 0, "", (len(self.codes), end))]]
        settled: tuple[dict, dict] = ({}, {})
        best = float("inf")
        while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
            side = int(not settled[1] or heaps[1][0][0] < heaps[0][0][0])
            cost, done, audit, node = heapq.heappop(heaps[side])
            if node in settled[side]:
                continue
            settled[side][node] = cost, audit
            for initial, more, there in self.back(node) if side else self.onward(node):
                if there in settled[1 - side]:
                    best = min(best, cost + more + settled[1 - side][there][0])
                longer = initial + audit if side else audit + initial
                heapq.heappush(heaps[side], (cost + more, done + (there[0] != node[0]), longer, there))
        return min(
            (
                (best, audit + initial + settled[1][there][1])
                for node, (cost, audit) in settled[0].items()
                for initial, more, there in self.onward(node)
                if there in settled[1] and cost + more + settled[1][there][0] == best
            ),
            default=None,
        )


@lru_cache(maxsize=100_000)
def block_paths(codes: str, first: bool, last: bool) -> list[dict]:
    """The best way through a block for each role before and after it."""
    lattice = Lattice(codes, last)
    ways = [(a, b) for a in range(1 if first else 4) for b in ((EMPTY, ASSISTANT) if last else range(4))]
    found = [(a, b, lattice.least(a, b)) for a, b in ways]
    return [{"start": a, "end": b, "cost": way[0], "audit": way[1]} for a, b, way in found if way]


def chain(blocks: list[dict]) -> dict:
    """Join the ways through the blocks of a conversation, which are given in order."""
    # For each role so far: the cost and the place of the audit among those of the other roles.
    reached, choices = {EMPTY: (0, 0)}, []
    for block in blocks:
        options: dict[int, list] = {}
        for way in block["paths"]:
            if way["start"] in reached:
                cost, place = reached[way["start"]]
                options.setdefault(way["end"], []).append((cost + way["cost"], place, way["audit"], way["start"]))
        best = {end: min(found) for end, found in options.items()}
        order = sorted(best, key=lambda end: best[end][1:3])
        reached = {end: (best[end][0], order.index(end)) for end in best}
        choices.append(best)
    end = min((reached[state], state) for state in (EMPTY, ASSISTANT) if state in reached)[1]
    cost, parts = reached[end][0], []
    for block, best in zip(reversed(blocks), reversed(choices), strict=True):
        _, _, audit, end = best[end]
        parts.append({"block": block["block"], "start": end, "codes": block["codes"], "audit": audit})
    return {"cost": cost, "parts": parts[::-1]}


def repaired_order(start: int, codes: str, audit: str) -> list[dict]:
    """The messages that a block has after its edits: number of the old message, if any, and new role, if any."""
    state, passed, found = start, 0, []
    for step, initial in enumerate(audit):
        old = None if initial == "I" else passed
        if initial == "K":
            state = KEPT[codes[passed].lower()]
            found.append({"step": step, "message": old, "role": None})
        elif initial != "D":
            state = NEXT[state]
            found.append({"step": step, "message": old, "role": ROLES[state]})
        passed += initial != "I"
    return found


def by_row(function: Callable, schema: str) -> Callable[..., Column]:
    """A column function that applies a Python function to each row of its arguments."""
    return F.udf(function, schema, useArrow=True)


def checked_messages(messages: DataFrame) -> DataFrame:
    """Number the messages of each conversation (``place``, from 0) and mark their faults.

    They are ordered by turn (null first), then role and text.  ``fault`` is
    ``blank`` (nothing but white space), ``duplicate`` (role and text stood
    earlier), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or null.
    """
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    pair = F.concat(F.lag(initial).over(order), initial)
    same_turn = F.lag("turn").over(order).eqNullSafe(F.col("turn"))
    rows = messages.select("conv_id", "turn", "role", "text").withColumns({
        "place": F.row_number().over(order).cast("long") - 1,
        "last": F.lead(F.lit(1)).over(order).isNull(),
        "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)),
        "new_turn": F.col("turn").isNotNull() & ~same_turn,
    })
    copies = W.partitionBy("conv_id", "role", "text").orderBy("place")
    content = F.coalesce(F.rtrim("text", F.lit(WHITE)), F.lit(""))
    fault = (
        F.when(content == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.substring(content, -1, 1).isin(".", "!", "?"), "truncated")
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.translate(known, "sua-", BROKEN_OFF))
        .otherwise(known)
    )
    return rows.withColumn("fault", fault).withColumn("code", code)


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Keeping a message is free, giving it the other role
    costs 1, deleting it 2, inserting an empty one 5, and leaving one that
    breaks off 5.  Blank and repeated messages are always deleted.  The result
    is empty or has at most one system message at the start, then user and
    assistant in turn, the assistant last.

    Returns two tables.  The first has one row per conversation: ``gaps``
    (turns missing between the smallest and the largest), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` messages and of ``illegal``
    neighbours, and the repair's ``cost`` and ``audit`` (initials of keep,
    rerole, delete and insert).  The second has the repaired messages:
    ``conv_id``, ``block`` and ``step`` (their order), ``role`` and ``text``.

    Null texts are blank and null roles no known role.  Rows with a null
    ``conv_id`` form one conversation.  An empty table gives empty results.
    """
    checked = stored(checked_messages(messages), "checked-messages")
    block = F.floor(F.col("place") / BLOCK_MESSAGES)
    ordered = F.array_sort(F.collect_list(F.struct("place", "code")))
    counts = {
        "turns": F.count_if("new_turn"),
        **{kind: F.count_if(F.col("fault") == kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": F.count_if("illegal"),
    }
    blocks = checked.groupBy("conv_id", block.alias("block")).agg(
        F.array_join(F.transform(ordered, lambda x: x.code), "").alias("codes"),
        F.max("last").alias("last"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        *(count.alias(name) for name, count in counts.items()),
    )
    paths = by_row(block_paths, PATHS)("codes", F.col("block") == 0, "last")
    chained = stored(
        blocks.withColumn("paths", paths)
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
            *(F.sum(name).alias(name) for name in list(counts)[1:]),
            F.array_sort(F.collect_list(F.struct("block", "codes", "paths"))).alias("blocks"),
        )
        .withColumn("repair", by_row(chain_rows, CHAINED)("blocks"))
        .drop("blocks"),
        "repairs",
    )
    audit = F.array_join("repair.parts.audit", "")
    report = chained.select("conv_id", "gaps", *list(counts)[1:], "repair.cost", audit.alias("audit"))

    parts = chained.select("conv_id", F.inline("repair.parts"))
    steps = parts.select("conv_id", "block", F.inline(by_row(repaired_order, EDITS)("start", "codes", "audit")))
    steps = steps.withColumn("place", F.col("block") * BLOCK_MESSAGES + F.col("message"))
    old = checked.select(F.col("conv_id").alias("old_id"), F.col("place").alias("old_place"), F.col("role").alias("old_role"), "text")
    same = F.col("conv_id").eqNullSafe(F.col("old_id")) & (F.col("place") == F.col("old_place"))
    repaired = steps.join(old, same, "left").select(
        "conv_id", "block", "step", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def chain_rows(blocks: list) -> dict:
    return chain([{**row.asDict(recursive=True)} for row in blocks])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines; one pass over sorted rows, whatever their number."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                line = f"{role}:{text}".encode()
                if state is not None and conv_id == current:
                    state.update(b"\n" + line)
                    continue
                if state is not None:
                    ids.append(current)
                    digests.append(state.hexdigest())
                current, state = conv_id, hashlib.sha256(line)
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, batch.schema[0].type), "sha256": pa.array(digests, pa.string())})
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], batch.schema[0].type), "sha256": [state.hexdigest()]})

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step").select("conv_id", "role", "text")
    key = repaired.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"conv_id {key}, sha256 string")
