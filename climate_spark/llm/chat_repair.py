"""Repairing conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty or has an optional system turn, then turns of user
and assistant by turns, the last one the assistant's. Turns may be kept, given
another role, deleted or inserted, each at a price, and the cheapest way to a
sound conversation is a shortest path through a lattice: how many turns are done,
and who spoke last.

The path is found by an auction. Every node has a price, at first 0, that never
exceeds what any arc from it costs together with the price of its end. A path
grows from the start along its cheapest arc. If no arc matches the price of its
last node, that price rises to the cheapest and the path draws back by one node.
In the end an arc whose cost is the difference of its ends' prices is tight, and
all cheapest paths run along tight arcs. The first of them by letter is traced.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# What each edit costs. A turn that was cut off and stays costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns whose lattice is solved at once; a long conversation is solved from its
#: last such stretch to its first, so the work grows with its length.
STRETCH = 32
PLAIN = r"[^\x20\x09-\x0D]"

# Who spoke last: nobody yet, system, user, assistant. The user follows all but itself.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {USER: "u", ASSISTANT: "a"}


def arcs_from(node: tuple[int, int], shape: str, ends: dict[int, int], last: bool):
    """Arcs as (edit's initial, next node, cost). ``shape`` has a letter for each
    turn: its role's initial if that is s, u or a, else x, as a capital if the
    turn was cut off, and - if it has to go. ``ends`` is what it costs to go on
    after the last turn, by who spoke last."""
    done, spoke = node
    to = NEXT[spoke]
    if done < len(shape):
        turn = shape[done]
        if turn != "-":
            more = CUT_OFF if turn.isupper() else 0
            if turn.lower() == INITIAL[to]:
                yield "K", (done + 1, to), more
            if turn.lower() == "s" and spoke == NOBODY:
                yield "K", (done + 1, SYSTEM), more
            yield "R", (done + 1, to), REROLE + more
        yield "D", (done + 1, spoke), DELETE
    elif spoke in ends:
        yield "", (done + 1, 0), ends[spoke]
    if done < len(shape) or last:  # otherwise the next stretch inserts it
        yield "I", (done, to), INSERT


def auction(start: tuple[int, int], prices: dict, arcs) -> int:
    """Raise ``prices`` until a path from ``start`` reaches the end of ``arcs``,
    the only node without any, and return its length."""
    path = [start]
    while out := arcs(path[-1]):
        best, node = min((cost + prices.get(to, 0), to) for _, to, cost in out)
        if prices.get(path[-1], 0) < best:
            prices[path[-1]] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(node)
    return prices.get(start, 0)


def first_tight_path(start: tuple[int, int], prices: dict, arcs) -> tuple[str, int]:
    """The edits of the first cheapest path by letter, and who speaks last."""
    path, letters, dead = [start], [], set()
    while out := arcs(path[-1]):
        here = path[-1]
        tight = [(edit, to) for edit, to, cost in out if to not in dead and prices.get(here, 0) == cost + prices.get(to, 0)]
        if tight:
            edit, to = min(tight)
            letters.append(edit)
            path.append(to)
        else:
            dead.add(path.pop())
            letters.pop()
    return "".join(letters), path[-2][1]


def cheapest_edits(shape: str) -> tuple[str, int]:
    """The edits' initials in order, and their cost, for a conversation's shape."""
    starts = range(0, max(len(shape), 1), STRETCH)
    solved, ends, total = [], {NOBODY: 0, ASSISTANT: 0}, 0
    for at in reversed(starts):
        part, last, known = shape[at : at + STRETCH], at == starts[-1], {}

        def arcs(node, part=part, ends=ends, last=last, known=known):
            if node not in known:
                known[node] = list(arcs_from(node, part, ends, last)) if node[0] <= len(part) else []
            return known[node]

        prices: dict = {}
        solved.append((arcs, prices))
        costs = {spoke: auction((0, spoke), prices, arcs) for spoke in (range(4) if at else [NOBODY])}
        # Only differences matter from here on. They are small, which keeps auctions short.
        least = min(costs.values())
        ends, total = {spoke: cost - least for spoke, cost in costs.items()}, total + least
    edits, spoke = [], NOBODY
    for arcs, prices in reversed(solved):
        letters, spoke = first_tight_path((0, spoke), prices, arcs)
        edits.append(letters)
    return "".join(edits), total


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns in order with column ``fault``: ``blank``, ``duplicate`` (of an
    earlier turn's role and text), ``truncated`` (doesn't end a sentence) or null,
    ``position`` in the conversation, and ``illegal``, whether the turn before is
    of a role that it can't follow.

    Turns with equal numbers follow in order of role and text, those without one
    come first. Null roles and texts count as a space."""
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = W.partitionBy("conv_id", "role", "text").orderBy("position")
    fault = (
        F.when(~F.col("text").rlike(PLAIN), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    initials = F.concat(F.left(F.lag("role").over(ordered), F.lit(1)), F.left("role", F.lit(1)))
    placed = turns.withColumns({"position": F.row_number().over(ordered) - 1, "illegal": F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False))})
    return placed.withColumn("fault", fault)


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in the turn numbers, how many turns are
    ``blank``, ``duplicate``, ``truncated`` and ``illegal``, and the cheapest
    edits, ``audit``, with their ``cost``."""
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    count = lambda found, name: F.count(F.when(found, 1)).alias(name)
    # A thousand turns become one piece of text before a conversation meets.
    pieces = faults.withColumn("letter", letter).groupBy("conv_id", F.expr("position div 1000").alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "letter"))), lambda t: t["letter"]), "").alias("shape"),
        *[count(F.col("fault") == name, name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("illegal"), "illegal"),
    )
    whole = pieces.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "shape"))), lambda t: t["shape"]), "").alias("shape"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")],
    )
    numbers = faults.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )

    def solve(shapes: pa.Array) -> pa.Array:
        shapes = shapes.to_pylist()
        known = {s: cheapest_edits(s) for s in set(shapes)}
        found = [known[s] for s in shapes]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())], names=["audit", "cost"])

    solved = whole.join(numbers, "conv_id").withColumn("solved", F.arrow_udf(solve, "audit string, cost long")("shape"))
    return solved.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "solved.cost", "solved.audit")


def apply_repairs(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations' turns: ``conv_id``, ``place``, ``role`` and
    ``text``, and ``edit``, which is K, R or I."""
    edits = plans.where("audit <> ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("place", "edit"))
    before = W.partitionBy("conv_id").orderBy("place")
    edits = edits.withColumn("position", F.count(F.when(F.col("edit") != "I", 1)).over(before) - 1)
    kept = edits.where("edit <> 'D'")
    # A system turn is only ever kept at the start; from there on users and assistants take turns.
    number = F.row_number().over(before)
    turns = kept.withColumn("number", number).join(faults.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
    first_is_system = F.first(F.when((F.col("edit") == "K") & F.startswith("role", F.lit("s")), 1).otherwise(0)).over(before)
    turns = turns.withColumn("number", F.col("number") - first_is_system)
    expected = F.when(F.col("number") % 2 == 1, "user").otherwise("assistant")
    inserted = F.col("edit") == "I"
    return turns.select("conv_id", "place", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(expected).alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def hash_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the hash of ``role:text`` of its turns,
    joined by line feeds. A hash needs a conversation's turns in order, so one
    task reads them, a batch at a time."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        current, digest = None, None
        row = lambda: pa.RecordBatch.from_arrays([current, pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])
        for batch in batches:
            done = []
            for i, (line, place) in enumerate(zip(batch["line"].to_pylist(), batch["start"].to_pylist())):
                if place:
                    if digest:
                        done.append(row())
                    current, digest = batch["conv_id"].slice(i, 1), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield from done
        if digest:
            yield row()

    first = F.row_number().over(W.partitionBy("conv_id").orderBy("place")) == 1
    lines = turns.select("conv_id", first.alias("start"), F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and the repaired text's hash for every ``conv_id``
    of ``conversations``. Those without turns are sound: all numbers are 0."""
    faults = find_faults(turns)
    plans = plan_repairs(faults)
    hashes = hash_conversations(apply_repairs(faults, plans))
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()} | dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
    found = conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(hashes, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(F.col(c), F.lit(nothing[c])).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")])
