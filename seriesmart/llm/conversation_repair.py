"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or holds an optional system turn and then pairs of user and assistant
turns. What a repair costs depends on nothing but a conversation's signature: one symbol a turn for its role
and faults. Signatures are few and share their ends, so they form an automaton whose nodes are distinct
endings. What the rest costs from a node on, and the edit that begins the best rest, are found once for each
state that the grammar can be in there, for all conversations that end alike.

Sorted by their reversed text, signatures with a common ending stand together, so a task holds no more of
the automaton than the nodes of one signature.

Edits: Keep a turn (free), give it the Role that fits (2), Delete it (3; a must for blank and repeated
turns), Insert an empty turn (2). A kept turn whose text is cut off costs 1 more. Of equally cheap repairs
the one whose edits come first in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.storage import written

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = (START, ASSISTANT)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER_NEXT = (USER, USER, ASSISTANT, USER)

DELETE_COST, ROLE_COST, INSERT_COST, CUT_OFF_COST = 3, 2, 2, 1

COPIES = 8
"""Repairs are joined to conversations in this many copies, so that a very common signature is no single key."""

SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _in_order() -> list[Column]:
    """Turns without a number come first; equal numbers are ordered by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _kept_state(symbol: str, state: int) -> int | None:
    """The state after a turn of this role is kept, None where the grammar has no place for it."""
    if symbol == "e":  # a turn without a role has no initial and changes nothing
        return state
    if symbol == "s":
        return SYSTEM if state == START else None
    return AFTER_NEXT[state] if symbol == NEXT_ROLE[state][0] else None


Node = list[tuple[int, str, int]]
"""For each grammar state: the cost of the rest, the edit that begins it ('' at the end) and the state after it."""


def _with_inserts(options: list[dict[str, tuple[int, int]]]) -> Node:
    """Choose the best edit in each state, given the cost and following state of those that take a turn."""
    costs = [min(cost for cost, _ in own.values()) if own else 1 << 60 for own in options]
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[AFTER_NEXT[state]]) for state, cost in enumerate(costs)]
    node = []
    for state, own in enumerate(options):
        edits = own | {"I": (INSERT_COST + costs[AFTER_NEXT[state]], AFTER_NEXT[state])}
        edit = min(edit for edit, (cost, _) in edits.items() if cost == costs[state])
        node.append((costs[state], edit, edits[edit][1]))
    return node


END = _with_inserts([{"": (0, state)} if state in WHOLE else {} for state in range(4)])


def _node(symbol: str, rest: Node) -> Node:
    """The node of an ending that is one turn longer."""
    options, role = [], symbol.lower()
    extra = CUT_OFF_COST if symbol.isupper() else 0
    for state in range(4):
        own = {"D": (DELETE_COST + rest[state][0], state)}
        if symbol != "d":
            kept = _kept_state(role, state)
            if kept is not None:
                own["K"] = extra + rest[kept][0], kept
            own["R"] = ROLE_COST + extra + rest[AFTER_NEXT[state]][0], AFTER_NEXT[state]
        options.append(own)
    return _with_inserts(options)


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost and edits of every signature; they come in the order of their reversed text."""
    nodes, last = [END], ""
    for frame in batches:
        rows = []
        for signature in frame["signature"]:
            ending = signature[::-1]
            shared = 0
            while shared < min(len(ending), len(last)) and ending[shared] == last[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for symbol in ending[shared:]:
                nodes.append(_node(symbol, nodes[-1]))
            last = ending
            edits, state, at = [], START, len(ending)
            while True:
                _, edit, state = nodes[at][state]
                if not edit:
                    break
                edits.append(edit)
                at -= edit != "I"
            rows.append((signature, nodes[-1][START][0], "".join(edits)))
        yield pd.DataFrame(rows, columns=["signature", "cost", "audit"])


def _turns(conversations: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))


def signatures(turns: DataFrame) -> DataFrame:
    """conv_id, signature, gaps in the numbering, and how many turns have which fault, for each conversation.

    A symbol is the role's initial (s, u, a, x for others, e for none), in upper case if the text is cut
    off, or d for a turn that has to go.
    """
    in_order = Window.partitionBy("conv_id").orderBy(*_in_order())
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "blank").when(F.row_number().over(equal) > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial == "", "e").when(initial.isin("s", "u", "a"), initial).otherwise("x")
    flagged = turns.select("conv_id", "turn", "role", "text", fault.alias("fault"), initial.alias("initial"), symbol.alias("symbol"))
    lined_up = flagged.select(
        "conv_id", "turn", "fault", F.row_number().over(in_order).alias("place"),
        F.concat(F.lag("initial").over(in_order), "initial").alias("pair"), F.lag("turn").over(in_order).alias("before"),
        F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper("symbol"))
        .otherwise(F.col("symbol")).alias("symbol"),
    )
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn)
    line = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda turn: turn["symbol"]), "")

    def count(condition: Column) -> Column:
        return F.count_if(F.coalesce(condition, F.lit(False)))

    return lined_up.groupBy("conv_id").agg(
        line.alias("signature"), F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )


def repairs(signed: DataFrame) -> DataFrame:
    """Add `cost` and `audit`, the edits' initials, to conversations with their signatures."""
    ending = F.reverse("signature")
    distinct = signed.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
    found = distinct.mapInPandas(_repairs, "signature string, cost long, audit string")
    copies = found.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    copy = F.pmod(F.hash("conv_id"), F.lit(COPIES)).alias("copy")
    return signed.select("*", copy).join(copies, ["signature", "copy"]).drop("copy", "signature")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply edits to turns; each conversation's edits come before its turns. Yields the turns that result."""
    conversation, edits, place, state, made = None, "", 0, START, 0
    rows: list[tuple] = []

    def add(role: str, text: str) -> None:
        nonlocal made
        made += 1
        rows.append((conversation, made, role, text))

    def insert() -> None:
        nonlocal place, state
        while place < len(edits) and edits[place] == "I":
            add(NEXT_ROLE[state], "")
            place, state = place + 1, AFTER_NEXT[state]

    for frame in batches:
        for conv_id, own, role, text in zip(frame["conv_id"], frame["audit"], frame["role"], frame["text"], strict=True):
            if own is not None:
                insert()
                conversation, edits, place, state, made = conv_id, own, 0, START, 0
                continue
            insert()
            if edits[place] == "K":
                state = _kept_state(role[:1] or "e", state)
                add(role, text)
            elif edits[place] == "R":
                add(NEXT_ROLE[state], text)
                state = AFTER_NEXT[state]
            place += 1
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])
        rows.clear()
    insert()
    yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each repaired conversation; a conversation without turns left does not come up."""
    current, digest = None, None
    for frame in _repaired(batches):
        done = []
        for conv_id, turn, role, text in frame.itertuples(index=False):
            if turn == 1:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "replace"))
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def _edits_before_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's edits and then its turns in order, within one partition.

    A task streams through them, so it never holds a whole conversation.
    """
    none = F.lit(None)
    rows = turns.withColumn("audit", none.cast("string")).unionByName(audits.select(
        "conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), "audit"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), *_in_order())


def repaired(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 1), role and text.

    Null texts count as blank and null roles as none. Rows without conv_id form a conversation too.
    """
    turns = _turns(conversations)
    audits = repairs(signatures(turns))
    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string"
    return _edits_before_turns(turns, audits).mapInPandas(_repaired, schema)


def repair_summary(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of what it leaves.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by their first fault, and
    illegal the neighbours whose roles may not follow each other. `audit` holds the edits' initials, and
    repaired_sha256 is the digest of the repaired turns as `role:text`, one a line.
    """
    turns = _turns(conversations)
    found = written(repairs(signatures(turns)))
    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    digests = _edits_before_turns(turns, found).mapInPandas(_digests, schema).withColumnRenamed("conv_id", "_conv_id")
    nothing = hashlib.sha256().hexdigest()
    joined = found.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
    return joined.select("conv_id", *SUMMARY, "cost", "audit", F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
