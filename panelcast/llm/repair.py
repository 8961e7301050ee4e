"""Repair of damaged conversations at the lowest cost.

A conversation should hold an optional system turn, then user and assistant
turns in alternation, ending with the assistant.  Turns may be kept, given the
other role, deleted or inserted, each at a price; the cheapest sequence of edits
is the conversation's audit, and of equally cheap ones the first in alphabetical
order.

Edits are chosen by dynamic programming over the turns.  The sequences that are
still in the running share their prefixes: each is a linked node with its letter,
a hash of all letters up to it, and its ancestors at distances 1, 2, 4 and so on.
Two equally cheap sequences are compared at their first difference, which a
search over ancestors finds by their hashes; equal hashes are verified.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.joins import join_null_safe
from panelcast.operators.series import number_records
from panelcast.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Added for a turn that breaks off and isn't deleted.
CUT_SHORT = 5
ROLES = {"u": "user", "a": "assistant"}
# What may follow which last role; a conversation ends empty or after the assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
# A sequence this much dearer than another can't win: the other reaches the same turns for less.
MARGIN = 2 * PRICES[INSERT] + PRICES[DELETE]
# Nodes held before the letters that all sequences share are set aside.
NODES = 65536
# Consecutive turns joined at once, so that no task sorts a whole long conversation.
BLOCK = 4096

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "k"


class Edits:
    """Sequences of steps as linked nodes; node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.steps, self.hashes, self.ancestors, self.depths = [""], [0], [[]], [0]

    def add(self, parent: int, step: str) -> int:
        """The node for the sequence of ``parent`` with one more step."""
        above = [parent]
        while len(self.ancestors[above[-1]]) >= len(above):
            above.append(self.ancestors[above[-1]][len(above) - 1])
        self.steps.append(step)
        self.hashes.append((self.hashes[parent] * 1_000_003 + hash_of(step)) % (2**61 - 1))
        self.ancestors.append(above)
        self.depths.append(self.depths[parent] + 1)
        return len(self.steps) - 1

    def above(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at a depth."""
        while (rise := self.depths[node] - depth) > 0:
            node = self.ancestors[node][rise.bit_length() - 1]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth stand for equal sequences; equal hashes are verified."""
        if self.hashes[a] != self.hashes[b]:
            return False
        while a != b and self.steps[a] == self.steps[b]:
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        return a == b

    def before(self, a: int, b: int) -> bool:
        """Whether the sequence of ``a`` comes before that of ``b`` in alphabetical order."""
        depth = min(self.depths[a], self.depths[b])
        low, high = self.above(a, depth), self.above(b, depth)
        if self.same(low, high):
            return self.depths[a] < self.depths[b]
        for i in reversed(range(depth.bit_length())):
            # Rise as long as the sequences differ, down to the first difference.
            if i < len(self.ancestors[low]) and not self.same(self.ancestors[low][i], self.ancestors[high][i]):
                low, high = self.ancestors[low][i], self.ancestors[high][i]
        return self.steps[low] < self.steps[high]

    def listed(self, node: int) -> list[str]:
        """The steps of a node's sequence, first to last."""
        steps = []
        while node:
            steps.append(self.steps[node])
            node = self.ancestors[node][0]
        return steps[::-1]


def hash_of(step: str) -> int:
    return int.from_bytes(step.encode(), "big")


def _moves(role: str, fault: str, last: str) -> list[tuple[str, int, str]]:
    """The edits of a turn after role ``last``: the step, its price, and the last role then."""
    found = [(DELETE + "-", PRICES[DELETE], last)]
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_SHORT if fault == TRUNCATED else 0
        if role in FOLLOWS[last]:
            found.append((KEEP + role, PRICES[KEEP] + extra, role))
        found += [(REROLE + to, PRICES[REROLE] + extra, to) for to in FOLLOWS[last] if to in ROLES and to != role]
    return found


def _offer(edits: Edits, best: dict, last: str, cost: int, parent: int, step: str) -> None:
    """Enter a sequence as the best one that ends with role ``last``, if it is."""
    if last in best and best[last][0] < cost:
        return
    node = edits.add(parent, step)
    if last not in best or cost < best[last][0] or edits.before(node, best[last][1]):
        best[last] = cost, node


@lru_cache(maxsize=16384)
def cheapest_edits(turns: str, nodes: int = NODES) -> tuple[int, str]:
    """The cost and the steps that repair a conversation.

    ``turns`` has two characters for each turn, its role's initial and its fault;
    the steps have two for each edit, its letter and the initial of the role that
    results, ``-`` if none.  Conversations of the same roles and faults are alike.
    """
    edits, best, settled, limit = Edits(), {"": (0, 0)}, [], nodes
    for at in range(0, len(turns) + 1, 2):
        # Insertions come in between; two in a row reach every role.
        for _ in range(2):
            for last, (cost, node) in list(best.items()):
                for to in FOLLOWS[last]:
                    if to in ROLES:
                        _offer(edits, best, to, cost + PRICES[INSERT], node, INSERT + to)
        if at == len(turns):
            break
        reached: dict = {}
        lowest = min(cost for cost, _ in best.values())
        for last, (cost, node) in best.items():
            if cost <= lowest + MARGIN:
                for step, price, to in _moves(turns[at], turns[at + 1], last):
                    _offer(edits, reached, to, cost + price, node, step)
        best = reached
        if len(edits.steps) > limit:
            open_steps = {last: edits.listed(node) for last, (_, node) in best.items()}
            shared = len(commonprefix(list(open_steps.values())))
            settled += next(iter(open_steps.values()))[:shared]
            edits = Edits()
            for last, steps in open_steps.items():
                node = 0
                for step in steps[shared:]:
                    node = edits.add(node, step)
                best[last] = best[last][0], node
            limit = max(nodes, 4 * len(edits.steps))
    done = {last: best[last] for last in ("", "a") if last in best}
    cost = min(cost for cost, _ in done.values())
    first, *others = [node for price, node in done.values() if price == cost]
    for node in others:
        first = node if edits.before(node, first) else first
    return cost, "".join(settled + edits.listed(first))


@F.pandas_udf(T.StructType().add("cost", "long").add("steps", "string"))
def _repair(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(t) for t in turns], columns=["cost", "steps"])


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at, initial, fault`` of every turn; ``at`` counts a conversation's turns from 1.

    Turns come in order of ``turn``, nulls first; those with the same number in
    order of role and text.  A turn is blank, or repeats an earlier one, or
    breaks off before the end of a sentence; the first of these counts.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    numbered = number_records(plain, "conv_id", ["turn", "role", "text"], "at")
    first = F.min("at").over(Window.partitionBy("conv_id", "role", "text"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("at") > first, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    return numbered.withColumns({
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), "fault": fault})


def _joined_in_order(marked: DataFrame) -> DataFrame:
    """``conv_id, turns``: the initials and faults of each conversation's turns in one string."""
    def run(order: str, piece: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, piece))), lambda x: x[piece]), "")

    blocks = marked.select("conv_id", "at", F.concat("initial", "fault").alias("piece")).groupBy(
        "conv_id", F.floor((F.col("at") - 1) / BLOCK).alias("block")).agg(run("at", "piece").alias("piece"))
    return blocks.groupBy("conv_id").agg(run("block", "piece").alias("turns"))


def repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation of :func:`marked_turns`: its faults and its cheapest repair.

    ``gaps`` counts the missing turn numbers between the lowest and the highest,
    ``illegal`` the neighbouring turns whose roles can't follow each other.
    ``steps`` is the audit with the resulting roles in between.
    """
    count = {name: F.count_if(F.col("fault") == fault) for name, fault in
             (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    numbers = marked.groupBy("conv_id", "turn").agg(*[n.alias(name) for name, n in count.items()]).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).cast("long").alias(name) for name in count])
    found = _joined_in_order(marked).withColumn("repair", _repair("turns"))
    roles = F.regexp_replace("turns", "(.).", "$1")
    # A pair counts where it starts, so that overlapping ones are all seen.
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return join_null_safe(numbers, found, ["conv_id"]).select(
        "conv_id", "gaps", *count, (F.length(roles) - 1 - legal).cast("long").alias("illegal"), "repair.cost",
        F.regexp_replace("repair.steps", "(.).", "$1").alias("audit"), "repair.steps")


def repaired_turns(marked: DataFrame, repaired: DataFrame) -> DataFrame:
    """``conv_id, at, part, role, text``: the turns after the edits, in order of ``at`` and ``part``.

    Inserted turns have an empty text and no role but user or assistant.
    """
    # Each turn's own edit with the insertions before it; those after the last turn stand alone.
    each = F.regexp_extract_all("steps", F.lit("(?:I.)*[KRD].|(?:I.)+$"), F.lit(0))
    edits = repaired.select("conv_id", F.posexplode(each).alias("at", "edits")).withColumn("at", F.col("at") + 1)
    turns = join_null_safe(edits, marked.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left")
    steps = turns.select("conv_id", "at", F.posexplode(F.regexp_extract_all("edits", F.lit(".."), F.lit(0))).alias(
        "part", "step"), "role", "text").where(~F.col("step").startswith(DELETE))
    given = F.when(F.col("step").endswith("u"), ROLES["u"]).otherwise(ROLES["a"])
    return steps.select(
        "conv_id", "at", "part", F.when(F.col("step").startswith(KEEP), F.col("role")).otherwise(given).alias("role"),
        F.when(F.col("step").startswith(INSERT), "").otherwise(F.col("text")).alias("text"))


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The :func:`repairs` and the :func:`repaired_turns` of a table of conversations.

    ``turns`` has ``conv_id, turn, role, text``.  Null roles and texts count as
    empty, so such a turn is blank; turns without ``conv_id`` form one
    conversation; repeated rows are duplicates of each other.  An empty table
    gives empty results.
    """
    marked = stored(marked_turns(turns), "marked-turns")
    repaired = stored(repairs(marked), "repairs")
    return repaired, repaired_turns(marked, repaired)
