"""Cheapest edits that give conversations a sound structure: an optional system turn, then
user and assistant turns in pairs.

Turns are kept, given another role or deleted, and empty turns are inserted. How the roles
stand so far is one of four states, so the least cost from any turn to the end is a vector of
four numbers. These vectors are computed backward but stored only at checkpoints, about as many
as a checkpoint has turns; the forward walk computes the others again and takes, among the
cheapest edits, the first in the alphabet. Long conversations are cut into slices. The costs of
crossing each slice join them, so slices are walked side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from cabflow.llm.tables import stored
from cabflow.session import ship_package

#: The most turns in a slice.
SLICE = 1 << 16
BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

# What stands so far: nothing, a system turn, an open user turn, a full pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
#: The state after the only user or assistant turn that may follow each state.
FOLLOWS = (USER, USER, PAIR, USER)
#: The cost to close a conversation in each state, by insertions.
CLOSING = (0, 6, 3, 0)
NEVER = 1 << 50

# A turn's code is its role (system, user, assistant, other) plus four times its fault.
SOUND, TRUNCATED, UNFIT = range(3)


def _moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn in ``state``, by letter: edit, cost and the state afterwards."""
    fault, role = divmod(code, 4)
    moves = [(DELETE, COSTS[DELETE], state)]
    if fault != UNFIT:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        after = FOLLOWS[state]
        if role == 0 and state == NOTHING:
            moves.append((KEEP, extra, SYSTEM))
        elif role == (1 if after == USER else 2):
            moves.append((KEEP, extra, after))
        moves.append((REROLE, COSTS[REROLE] + extra, after))
    return moves


MOVES = [[_moves(code, state) for state in range(4)] for code in range(12)]


def costs_before(code: int, after: Sequence[int]) -> tuple[int, ...]:
    """The least cost to the end from each state before a turn, given those after it."""
    own = [min(cost + after[to] for _, cost, to in moves) for moves in MOVES[code]]
    own[USER], own[PAIR] = (min(own[USER], COSTS[INSERT] + own[PAIR]),
                            min(own[PAIR], COSTS[INSERT] + own[USER]))
    return (min(own[NOTHING], COSTS[INSERT] + own[USER]),
            min(own[SYSTEM], COSTS[INSERT] + own[USER]), own[USER], own[PAIR])


def crossing_costs(codes: Sequence[int]) -> list[int]:
    """The least cost from each state before the turns to each state after them, row by row."""
    columns = []
    for end in range(4):
        costs = tuple(0 if state == end else NEVER for state in range(4))
        for code in reversed(codes):
            costs = costs_before(code, costs)
        columns.append(costs)
    return [column[start] for start in range(4) for column in columns]


def costs_after_slices(crossings: Sequence[Sequence[int]]) -> list[list[int]]:
    """The least costs to the end after each slice of one conversation."""
    after = [list(CLOSING)]
    for crossing in reversed(crossings[1:]):
        after.append([min(crossing[4 * state + to] + after[-1][to] for to in range(4))
                      for state in range(4)])
    return after[::-1]


def tight_edits(codes: Sequence[int], state: int, after: Sequence[int]) -> Iterator[tuple[int, str, int]]:
    """The alphabetically first of the cheapest edits from ``state`` on, as the turn's place,
    the edit and the state afterwards. ``after`` holds the costs after the last turn."""
    stride = isqrt(len(codes)) + 1
    checkpoints, costs = {}, tuple(after)
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % stride == 0 or at == len(codes) - 1:
            checkpoints[at // stride] = costs
        costs = costs_before(codes[at], costs)
    for block in range(-(-len(codes) // stride)):
        own = codes[block * stride: (block + 1) * stride]
        vectors = [checkpoints[block]]
        for code in reversed(own):
            vectors.append(costs_before(code, vectors[-1]))
        for at, code in enumerate(own, block * stride):
            here = vectors.pop()
            while True:
                tight = {edit: to for edit, cost, to in MOVES[code][state]
                         if cost + vectors[-1][to] == here[state]}
                if DELETE not in tight and COSTS[INSERT] + here[FOLLOWS[state]] == here[state]:
                    state = FOLLOWS[state]
                    yield at, INSERT, state
                else:
                    edit = min(tight)
                    state = tight[edit]
                    yield at, edit, state
                    break


def closing_edits(state: int) -> Iterator[tuple[str, int]]:
    """The insertions that close a conversation, each with the state afterwards."""
    while CLOSING[state]:
        state = FOLLOWS[state]
        yield INSERT, state


def order_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with ``row``, a number that rises with
    conversation and turn. A conversation may stretch over many tasks."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "ordered-turns")


def cut_slices(ordered: DataFrame) -> DataFrame:
    """Up to ``SLICE`` turns of one conversation per row: ``first_row``, the ``codes`` of its
    turns and how many are ``blank``, ``duplicate`` (role and text seen before) or
    ``truncated`` (no full stop, exclamation or question mark at the end)."""
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("row").alias("row")) \
        .select("row", F.lit(True).alias("is_first"))
    end = F.right(F.btrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.left("role", F.lit(1))
    turns = ordered.select(
        "conv_id", "row", (end == "").alias("blank"), (~end.isin(*".!?")).alias("open"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("role"),
    ).join(first, "row", "left")
    duplicate = ~F.col("blank") & F.col("is_first").isNull()
    truncated = ~F.col("blank") & ~duplicate & F.col("open")
    fault = F.when(F.col("blank") | duplicate, UNFIT).when(truncated, TRUNCATED).otherwise(SOUND)
    listed = F.array_sort(F.collect_list(F.struct("row", (4 * fault + F.col("role")).alias("code"))))
    return stored(turns.groupBy("conv_id", F.floor(F.col("row") / SLICE).alias("slice")).agg(
        F.min("row").alias("first_row"), listed.alias("turns"),
        *(F.count_if(condition).alias(name) for name, condition in
          (("blank", F.col("blank")), ("duplicate", duplicate), ("truncated", truncated))),
    ).select("conv_id", "first_row", F.col("turns.code").alias("codes"), "blank", "duplicate", "truncated"),
        "conversation-slices")


@F.pandas_udf(ArrayType(LongType()))
def _crossing_costs(codes: pd.Series) -> pd.Series:
    return codes.map(lambda own: crossing_costs(own.tolist()))


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _costs_after_slices(crossings: pd.Series) -> pd.Series:
    return crossings.map(lambda own: costs_after_slices([c.tolist() for c in own]))


@F.pandas_udf(ArrayType(IntegerType()))
def _end_states(codes: pd.Series, after: pd.Series) -> pd.Series:
    """The state after a slice for each state before it."""
    return pd.Series([[list(tight_edits(own.tolist(), start, costs.tolist()))[-1][2] for start in range(4)]
                      for own, costs in zip(codes, after, strict=True)])


@F.pandas_udf(ArrayType(IntegerType()))
def _states_between(ends: pd.Series) -> pd.Series:
    """The states after each of a conversation's slices but the last."""

    def follow(slices: Sequence[Sequence[int]]) -> list[int]:
        states = [NOTHING]
        for own in slices:
            states.append(int(own[states[-1]]))
        return states[1:]

    return ends.map(follow)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for first, codes, start, after, following in zip(
                batch["first_row"], batch["codes"], batch["start"], batch["after"],
                batch["next_row"], strict=True):
            codes, state = codes.tolist(), start
            place = 0
            for at, edit, state in tight_edits(codes, start, after.tolist()):
                cut = edit in (KEEP, REROLE) and codes[at] // 4 == TRUNCATED
                rows.append((first + at, place, edit, COSTS[edit] + cut * TRUNCATED_COST, state))
                place += 1
            if pd.isna(following):
                for edit, state in closing_edits(state):
                    rows.append((first + len(codes) - 1, place, edit, COSTS[edit], state))
                    place += 1
        yield pd.DataFrame(rows, columns=["row", "place", "edit", "cost", "state"])


def repaired_turns(ordered: DataFrame, slices: DataFrame) -> DataFrame:
    """Every edit: ``conv_id``, its order (``row``, ``place``), ``edit`` (its initial), ``cost``,
    and the ``role`` and ``text`` of the turn that it leaves, keeps out or puts in."""
    own = F.array_sort(F.collect_list(F.struct("first_row", "crossing")))
    conversations = slices.withColumn("crossing", _crossing_costs("codes")).groupBy("conv_id").agg(
        own.alias("own")).select(F.col("own.first_row").alias("rows"), F.col("own.crossing").alias("crossings"))
    after = conversations.select(F.explode(F.arrays_zip(
        "rows", _costs_after_slices("crossings").alias("after"),
        F.slice("rows", 2, F.size("rows")).alias("next"))).alias("own")).select(
        F.col("own.rows").alias("first_row"), "own.after", F.col("own.next").alias("next_row"))
    walks = stored(slices.select("conv_id", "first_row", "codes").join(after, "first_row"), "slice-costs")
    # Only conversations of several slices have turns that wait for the state before them.
    ends = walks.where("next_row is not null").select(
        "conv_id", F.struct("first_row", "next_row", _end_states("codes", "after").alias("ends")).alias("own")
    ).groupBy("conv_id").agg(F.array_sort(F.collect_list("own")).alias("own"))
    starts = ends.select(F.explode(F.arrays_zip(
        F.col("own.next_row").alias("rows"), _states_between("own.ends").alias("start"))).alias("own")) \
        .select(F.col("own.rows").alias("first_row"), "own.start")
    edits = walks.join(starts, "first_row", "left").select(
        "first_row", "next_row", "codes", "after", F.coalesce("start", F.lit(NOTHING)).alias("start")
    ).mapInPandas(_edits, "row bigint, place int, edit string, cost int, state int")
    new_role = F.when(F.col("state") == USER, "user").otherwise("assistant")
    inserted = F.col("edit") == INSERT
    return edits.join(ordered, "row").select(
        "conv_id", "row", "place", "edit", "cost",
        F.when(inserted | (F.col("edit") == REROLE), new_role).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Audit and digest of each conversation; its edits arrive in order."""
    columns = ["conv_id", "edit", "cost", "role", "text"]
    edits = (row for batch in batches for row in batch[columns].itertuples(index=False, name=None))
    rows = []
    for conv_id, own in groupby(edits, key=lambda edit: edit[0]):
        audit, total, digest, between = [], 0, hashlib.sha256(), ""
        for _, edit, cost, role, text in own:
            audit.append(edit)
            total += cost
            if edit != DELETE:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        rows.append((conv_id, total, "".join(audit), digest.hexdigest()))
        if len(rows) == 10_000:
            yield pd.DataFrame(rows, columns=["conv_id", "cost", "audit", "repaired_sha256"])
            rows = []
    yield pd.DataFrame(rows, columns=["conv_id", "cost", "audit", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and digest of its repair.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault, ``illegal`` the neighbouring
    roles that may not follow each other. ``audit`` holds the initials of the edits (Delete,
    Insert, Keep, Rerole) in order, ``repaired_sha256`` belongs to the lines ``role:text`` of
    the repaired conversation. Turns are taken in order of turn number, nulls first, then role
    and text. A null role or text counts as empty. Turns without a ``conv_id`` belong to no
    conversation and are left out. An empty table gives an empty result, and other columns are
    not read. A digest has to read a conversation in order, so one task streams each.
    """
    ship_package(turns.sparkSession)
    ordered = order_turns(turns)
    slices = cut_slices(ordered)
    numbers = ordered.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    before = F.lag(F.get("codes", F.size("codes") - 1)).over(Window.partitionBy("conv_id").orderBy("first_row"))
    roles = F.concat(F.array_compact(F.array(before)), "codes")
    pairs = F.zip_with(F.slice(roles, 1, F.size(roles) - 1), F.slice(roles, 2, F.size(roles)),
                       lambda a, b: a % 4 * 4 + b % 4)
    legal = [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]  # system-user, user-assistant, assistant-user
    faults = slices.withColumn("illegal", F.size(F.filter(pairs, lambda pair: ~pair.isin(legal)))) \
        .groupBy("conv_id").agg(*(F.sum(name).alias(name)
                                  for name in ("blank", "duplicate", "truncated", "illegal")))
    repairs = repaired_turns(ordered, slices).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "row", "place") \
        .mapInPandas(_digest, "conv_id bigint, cost bigint, audit string, repaired_sha256 string")
    return numbers.join(faults, "conv_id").join(repairs, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
