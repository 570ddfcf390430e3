"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns may be kept, deleted, given another role, or
added without text, each at a price.  Every turn becomes one symbol of its role
and fault; equal symbols in a row are one run.  A run advances the cost of each
state at once, through powers of its min-plus transition that are kept for all
conversations; the choices are then read off from the front, in halves of runs
that are kept as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Price of a truncated turn that is not deleted.
TRUNCATED = 5
#: A turn that must go: without text, or a repetition.
UNUSABLE = "x"

#: States by the last role: none yet, system, user, assistant; and where each role leads.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The only role that may be added in each state.
ADDED = ("u", "u", "a", "u")
#: Cost of ending in each state: what is missing is added.
END = tuple(COST[INSERT] * missing for missing in (0, 2, 1, 0))
NEVER = 1 << 60
EDITS = "cost long, audit string, sources array<int>, roles array<string>"
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int, str]]:
    """Edits of a turn in the order of their letters: letter, cost, next state, new role."""
    yield DELETE, COST[DELETE], state, ""
    if symbol == UNUSABLE:
        return
    role, extra = symbol.lower(), TRUNCATED if symbol.isupper() else 0
    if role in NEXT[state]:
        yield KEEP, COST[KEEP] + extra, NEXT[state][role], "."
    yield REROLE, COST[REROLE] + extra, NEXT[state][ADDED[state]], ADDED[state]


@lru_cache(maxsize=4096)
def transition(symbol: str, power: int) -> tuple[Costs, ...]:
    """Least cost from state to state over 2 ** ``power`` turns of ``symbol``."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, cost = [NEVER] * 4, 0
        for _ in range(4):  # turns may be added first; more than three lead to no new state
            for _, price, to, _ in _choices(symbol, state):
                row[to] = min(row[to], cost + price)
            state, cost = NEXT[state][ADDED[state]], cost + COST[INSERT]
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, power: int, after: Costs) -> Costs:
    """Cost to finish from each state ahead of 2 ** ``power`` turns, given the cost behind them."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in transition(symbol, power))


@lru_cache(maxsize=16384)
def _unroll(symbol: str, power: int, state: int, after: Costs) -> tuple[str, str, int]:
    """Letters, new roles and end state of the cheapest edits; the smallest letters among equals."""
    if power:
        middle = _relative(_before(symbol, power - 1, after))
        letters, roles, state = _unroll(symbol, power - 1, state, middle)
        more, more_roles, state = _unroll(symbol, power - 1, state, after)
        return letters + more, roles + more_roles, state
    ahead = _before(symbol, 0, after)
    letters = roles = ""
    while True:
        best = {letter: (to, role) for letter, cost, to, role in _choices(symbol, state)
                if cost + after[to] == ahead[state]}
        added = NEXT[state][ADDED[state]]
        if COST[INSERT] + ahead[added] == ahead[state] and DELETE not in best:
            letters, roles, state = letters + INSERT, roles + ADDED[state], added
            continue
        letter = min(best)
        return letters + letter, roles + (best[letter][1] or "-"), best[letter][0]


def _relative(costs: Costs) -> Costs:
    """Costs above the least one, so that equal situations are remembered once."""
    return tuple(cost - min(costs) for cost in costs)


def cheapest_edits(symbols: str) -> tuple[int, str, str]:
    """Cost, letters and new roles of the cheapest edits of a whole conversation.

    The new role is ``.`` for a kept turn and ``-`` for a deleted one.  Among
    equally cheap edits the smallest letters win.
    """
    blocks = [(symbol, power) for symbol, run in groupby(symbols)
              for size in [len(list(run))] for power in range(size.bit_length()) if size >> power & 1]
    costs, behind = END, []
    for symbol, power in reversed(blocks):
        behind.append(_relative(costs))
        costs = _before(symbol, power, costs)
    state, letters, roles = 0, [], []
    for (symbol, power), after in zip(blocks, reversed(behind)):
        chosen, new_roles, state = _unroll(symbol, power, state, after)
        letters.append(chosen)
        roles.append(new_roles)
    while END[state]:
        letters.append(INSERT)
        roles.append(ADDED[state])
        state = NEXT[state][ADDED[state]]
    return costs[0], "".join(letters), "".join(roles)


_remembered_edits = lru_cache(maxsize=65536)(cheapest_edits)


def _edits(symbols: pd.Series) -> pd.DataFrame:
    """Edits per conversation, and for each turn that is left its number (0: added) and new role."""
    rows = []
    for text in symbols:
        cost, letters, roles = (_remembered_edits if len(text) <= 64 else cheapest_edits)(text)
        at, sources = 0, []
        for letter in letters:
            at += letter != INSERT
            if letter != DELETE:
                sources.append(0 if letter == INSERT else at)
        rows.append((cost, letters, sources, [ROLES.get(role) for role in roles if role != "-"]))
    return pd.DataFrame(rows, columns=["cost", "audit", "sources", "roles"])


def _turns(conversations: DataFrame) -> DataFrame:
    """Rows in order with their fault, and what each conversation's summary counts."""
    solid = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(F.col("solid") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("solid").isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    # One shuffle by conversation serves both windows and the grouping after them.
    return (conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id")
            .withColumns({"solid": solid, "copy": F.row_number().over(same)}).withColumn("fault", fault)
            .withColumns({"at": F.row_number().over(order), "previous_turn": F.lag("turn").over(order),
                          "pair": F.concat(F.lag(initial).over(order), initial)})
            .withColumn("initial", initial))


def _symbol() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE)
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the repaired turns.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns go by ``turn``, nulls first, equal ones by role and text; a
    null role or text counts as a blank.  A turn's fault is the first of
    ``blank``, ``duplicate`` (same role and text as an earlier turn) and
    ``truncated`` (its text doesn't end a sentence).  Returns ``gaps`` (turn
    numbers missing between first and last), a count per fault, ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit`` (one
    letter per edit: keep, rerole, delete, insert) and ``repaired`` (array of
    role and text).  Repeated rows count as duplicates; an empty table gives an
    empty one.
    """
    def faults(name: str) -> Column:
        return F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)

    def repaired(source: Column, new_role: Column) -> Column:
        own = F.get("turns", source - 1)
        return F.struct(F.coalesce(new_role, own.role).alias("role"), F.coalesce(own.text, F.lit("")).alias("text"))

    row = F.struct("at", _symbol().alias("symbol"), "role", "text")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("previous_turn"))
    found = _turns(conversations).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        faults("blank"), faults("duplicate"), faults("truncated"),
        F.count_if(F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))).alias("illegal"),
        F.sort_array(F.collect_list(row)).alias("turns"))
    edited = found.withColumn("edits", F.pandas_udf(_edits, EDITS)(F.array_join(F.transform("turns", lambda t: t.symbol), "")))
    return edited.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit",
                         F.zip_with("edits.sources", "edits.roles", repaired).alias("repaired"))
