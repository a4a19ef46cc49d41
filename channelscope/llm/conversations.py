"""Repair of conversations so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Every turn is kept, given another role or deleted,
and empty turns may be inserted; the cheapest way wins, and of several the one
whose edit letters come first in ASCII order.

Costs are counted backwards from the end of a conversation, edits are chosen
forwards.  Conversations are cut into blocks about as long as the square root of
the longest one.  The costs between blocks are the only ones stored; those
within a block are computed again when its edits are chosen.  So a conversation
of any length is shared out over many tasks, and no task holds more than one
block, or one small entry for each block of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import stored

RETITLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: What the repaired turns end with so far: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: State after the user or assistant turn that may follow each state.
NEXT = (USER, USER, ASSISTANT, USER)
FAR = 10**15
WHITE = " \t\n\x0b\x0c\r"
SHORTEST_BLOCK = 1024

Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> Costs:
    """Lower the costs of states from which inserting turns is cheaper."""
    for state in (USER, ASSISTANT, USER, NOTHING, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[NEXT[state]])
    return tuple(costs)


END = _with_inserts([0, FAR, FAR, 0])


def _choices(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit letter, cost and next state of what can be done with a turn, letters in order.

    A turn is its role's initial, in upper case if the text is unfinished, or ``-`` if it must go.
    """
    yield "D", DELETE, state
    if turn != "-":
        cost = UNFINISHED if turn.isupper() else 0
        if turn in "sS" and state == NOTHING:
            yield "K", cost, SYSTEM
        elif turn in "uU" and NEXT[state] == USER or turn in "aA" and NEXT[state] == ASSISTANT:
            yield "K", cost, NEXT[state]
        yield "R", cost + RETITLE, NEXT[state]


def costs_before(turns: str, end: Costs) -> list[Costs]:
    """Cheapest cost from before each turn to the end of the conversation, by state, given those after the last turn."""
    found = [end]
    for turn in reversed(turns):
        after = found[-1]
        found.append(_with_inserts([min(cost + after[to] for _, cost, to in _choices(turn, state)) for state in STATES]))
    return found[::-1]


@lru_cache(1024)
def block_costs(turns: str) -> Costs:
    """Cheapest cost through a block from each state (rows) to each state (columns)."""
    ends = [costs_before(turns, tuple(0 if state == end else FAR for state in STATES))[0] for end in STATES]
    return tuple(min(ends[end][state], FAR) for state in STATES for end in STATES)


@lru_cache(1024)
def cheapest_edits(turns: str, end: Costs, last: bool, state: int) -> tuple[list[str], int]:
    """Edits for each turn (with ``I`` for turns inserted before it), and the state after them.

    The ``last`` block of a conversation also has what is inserted at its end.
    """
    costs, edits = costs_before(turns, end), []
    for i, turn in enumerate(turns):
        letters = ""
        while True:
            ways = [*_choices(turn, state), ("I", INSERT, NEXT[state])]
            rest = {letter: costs[i if letter == "I" else i + 1][to] for letter, _, to in ways}
            letter, _, state = min(way for way in ways if way[1] + rest[way[0]] == costs[i][state])
            letters += letter
            if letter != "I":
                break
        edits.append(letters)
    while last and state not in (NOTHING, ASSISTANT):
        edits[-1] += "I"
        state = NEXT[state]
    return edits, state


def _last_character(text: Column) -> Column:
    return F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with ``place``, which rises by one from turn to turn of a conversation within a partition.

    Turns of equal number are ordered by role and text; whole copies are told
    apart by where they were read, so that they need not share a partition.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("read", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text"), "read"]
    sorted_turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("read")
    return stored(sorted_turns.withColumn("place", F.monotonically_increasing_id()), "turns-in-order")


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``: blank, duplicate or truncated, the first that holds, else null."""
    last = _last_character(F.col("text"))
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    keyed = turns.filter(last != "").select("conv_id", "place", same.alias("same"))
    first = keyed.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = keyed.join(
        first.select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), "first"),
        F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same")) & (F.col("place") > F.col("first")),
    ).select("place", F.lit(True).alias("repeated"))
    fault = (
        F.when(last == "", "blank").when(F.col("repeated"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    return turns.join(later, "place", "left").withColumn("fault", fault).drop("repeated")


def _by_conversation(blocks: DataFrame, value: str, choose: Callable[[list], list], kind: str) -> DataFrame:
    """What ``choose`` makes of the values of each conversation's blocks, in order, as ``first`` and ``found``."""
    entries = F.array_sort(F.collect_list(F.struct("first", F.col(value).alias("value"))))
    gathered = blocks.groupBy("conv_id").agg(entries.alias("entries")).select("entries")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                (entry["first"], found)
                for entries in batch.column(0).to_pylist()
                for entry, found in zip(entries, choose([entry["value"] for entry in entries]))
            ]
            yield pa.RecordBatch.from_pylist([{"first": first, "found": found} for first, found in pairs], schema)

    schema = pa.schema([("first", pa.int64()), ("found", {"array<long>": pa.list_(pa.int64()), "long": pa.int64()}[kind])])
    return gathered.mapInArrow(chosen, f"first long, found {kind}")


def _costs_after(blocks: list[Costs]) -> list[list[int]]:
    """Costs after each block of a conversation, by state, and whether it is the last one."""
    after = [[*END, 1]]
    for block in reversed(blocks[1:]):
        end = after[-1]
        after.append([min(block[4 * state + to] + end[to] for to in STATES) for state in STATES] + [0])
    return after[::-1]


def _states_before(blocks: list[list[int]]) -> list[int]:
    """State in which each block of a conversation is entered, from the states to which it leads."""
    states = [NOTHING]
    for leads in blocks[:-1]:
        states.append(leads[states[-1]])
    return states


def _edited(conversations: DataFrame) -> DataFrame:
    """Turns in order with ``fault`` and ``edits``, the letters of what to do before and with each."""
    turns = stored(_with_faults(_in_order(conversations)), "turns-with-faults")
    longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    length = max(SHORTEST_BLOCK, 1 << isqrt(longest).bit_length())
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), "-").otherwise(initial)
    in_block = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = (
        turns.groupBy("conv_id", F.floor(F.col("place") / length))
        .agg(F.min("place").alias("first"), F.array_join(F.transform(in_block, lambda t: t["code"]), "").alias("turns"))
        .select("conv_id", "first", "turns")
    )

    def add(frame: DataFrame, name: str, kind: str, value: Callable[[dict], object]) -> DataFrame:
        schema = frame.withColumn(name, F.lit(None).cast(kind)).schema

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            types = {"array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
            for batch in batches:
                column = pa.array(map(value, batch.to_pylist()), types[kind])
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

        return frame.mapInArrow(added, schema)

    def edits(row: dict, state: int) -> tuple[list[str], int]:
        return cheapest_edits(row["turns"], tuple(row["after"][:4]), bool(row["after"][4]), state)

    blocks = stored(add(blocks, "costs", "array<long>", lambda row: block_costs(row["turns"])), "conversation-blocks")
    after = _by_conversation(blocks, "costs", _costs_after, "array<long>").withColumnRenamed("found", "after")
    blocks = blocks.drop("costs").join(after, "first")
    blocks = stored(add(blocks, "leads", "array<long>", lambda row: [edits(row, state)[1] for state in STATES]), "block-ends")
    before = _by_conversation(blocks, "leads", _states_before, "long").withColumnRenamed("found", "state")
    blocks = blocks.join(before, "first")
    chosen = add(blocks, "edits", "array<string>", lambda row: edits(row, row["state"])[0])
    # Places count up by one within a block.
    placed = chosen.select("first", F.posexplode("edits").alias("at", "edits")).select((F.col("first") + F.col("at")).alias("place"), "edits")
    return turns.join(placed, "place")


def _repaired(role: str, text: str, edits: str, state: int) -> tuple[list[tuple[str, str]], int]:
    """Turns that the edits at one turn leave, and the state after them."""
    left = []
    for letter in edits:
        if letter == "D":
            continue
        if letter == "K" and role[0] == "s":
            state = SYSTEM
        else:
            state = NEXT[state]
        due = "user" if state == USER else "assistant"
        left.append((role if letter == "K" else due, "" if letter == "I" else text))
    return left, state


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text of each conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    number, null first.  Returns one row per ``conv_id``: ``gaps`` (numbers
    missing between the lowest and the highest turn), ``blank``, ``duplicate``
    and ``truncated`` turns (each turn counts once, in this order), ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit`` (a
    letter per edit: D delete, I insert, K keep, R other role) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.

    A null text is blank, a null or unknown role has to change.  No turns give
    no rows.  One task reads a conversation as a stream, because a checksum
    needs its text in order; it never holds more than a batch.
    """
    rows = _edited(conversations).select("conv_id", "place", "turn", "role", "text", "fault", "edits")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = rows.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in counts], F.lit("").alias("audit"), F.lit("").alias("repaired_sha256")).schema

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    done += [current.report()] if current else []
                    current = _Conversation(row["conv_id"])
                current.add(row)
            yield pa.RecordBatch.from_pylist(done, _arrow(batch, counts))
        if current:
            yield pa.RecordBatch.from_pylist([current.report()], _arrow(batch, counts))

    return rows.mapInArrow(reported, schema)


def _arrow(batch: pa.RecordBatch, counts: list[str]) -> pa.Schema:
    numbers = [(name, pa.int64()) for name in counts]
    return pa.schema([("conv_id", batch.schema.field("conv_id").type), *numbers, ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Conversation:
    """Running totals over the turns of one conversation."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.lowest = self.highest = self.initial = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.state, self.text, self.lines = NOTHING, hashlib.sha256(), 0

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.highest:
            self.lowest = row["turn"] if self.lowest is None else self.lowest
            self.highest, self.numbers = row["turn"], self.numbers + 1
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = row["role"][:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        edits = row["edits"]
        self.audit.append(edits)
        self.cost += INSERT * edits.count("I") + DELETE * edits.count("D") + RETITLE * edits.count("R")
        self.cost += UNFINISHED * (row["fault"] == "truncated" and "D" not in edits)
        left, self.state = _repaired(row["role"], row["text"], edits, self.state)
        for role, text in left:
            self.text.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.lines += 1

    def report(self) -> dict:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        totals = {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost}
        return {"conv_id": self.conv_id, **totals, "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}
