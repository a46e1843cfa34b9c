"""Repair conversations whose turns were lost, repeated, emptied or given the wrong role.

A repaired conversation opens with at most one system turn, and then user and
assistant take turns, the assistant last.  The cheapest way there is found by
iterative-deepening A*: a depth-first search that tries the edits of each turn in
alphabetical order within a cost bound, and starts again with a higher bound
when it fails.  States that failed keep the cost they were proven to need, so
none is searched twice for nothing.

Turns are sorted over the whole table and searched in pieces.  A conversation
that lies in one piece, as nearly all do, is done there.  One that is cut, at the
edge of a partition or for its length, has each piece solved from every state to
every state, and its pieces are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import join_small
from tessera.session import checkpointed

SPACE = " \t\n\x0b\f\r"
PIECE_TURNS = 512
"""Turns searched at once; a longer conversation is cut."""
ROWS_AT_ONCE = 5_000

START, CLOSED = "^", "$"
"""No turn so far; and the aim of the last piece, a complete conversation."""
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
"""Whose turn it is after each state."""
ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
"""Costs of the edits, and of leaving a truncated turn in."""
LEGAL = {"su", "ua", "au"}
WAYS = "array<struct<entry:string,aim:string,cost:bigint,audit:string>>"


def cheapest(initials: str, faults: str, entry: str = START, aim: str = CLOSED) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair from the state ``entry`` to ``aim``; None if there is none.

    Edits are D(elete), I(nsert), K(eep) and R(erole); of equally cheap repairs
    the alphabetically first is returned.
    """
    if aim in (START, "s") and entry != aim and not (aim == "s" and entry == START and any(i == "s" and f in "t-" for i, f in zip(initials, faults, strict=True))):
        return None
    size = len(initials)
    forced = [DELETE if f in "bd" else min(DELETE, UNFINISHED * (f == TRUNCATED) + REROLE * (i not in ("s", "u", "a"))) for i, f in zip(initials, faults, strict=True)]
    rest = [0] * (size + 1)
    for at in range(size - 1, -1, -1):
        rest[at] = rest[at + 1] + forced[at]
    failed: dict[tuple[int, str], float] = {}

    def edits(at: int, state: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        """What may be done next, in alphabetical order: the letter, its cost and the state after it."""
        if at < size:
            yield "D", DELETE, (at + 1, state)
        if at < size or aim == CLOSED:
            yield "I", INSERT, (at, NEXT[state])
        if at < size and faults[at] in "t-":
            left_in = UNFINISHED * (faults[at] == TRUNCATED)
            if initials[at] == NEXT[state] or initials[at] == "s" and state == START:
                yield "K", left_in, (at + 1, initials[at])
            yield "R", REROLE + left_in, (at + 1, NEXT[state])

    def needed(node: tuple[int, str]) -> float:
        return failed.get(node, rest[node[0]])

    origin = (0, entry)
    while (bound := needed(origin)) < inf:
        path, frames = [], [[origin, bound, edits(*origin), inf, 0]]
        while frames:
            node, left, untried, least, _ = frames[-1]
            if node[0] == size and (node[1] == aim or aim == CLOSED and node[1] in (START, "a")):
                return bound, "".join(path)
            for letter, cost, to in untried:
                if cost + needed(to) <= left:
                    path.append(letter)
                    frames.append([to, left - cost, edits(*to), inf, cost])
                    break
                least = frames[-1][3] = min(least, cost + needed(to))
            else:
                failed[node] = max(least, needed(node))
                cost = frames.pop()[4]
                if frames:
                    path.pop()
                    frames[-1][3] = min(frames[-1][3], cost + failed[node])
    return None


def repair(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What each conversation needs, and its turns once repaired.

    The first table has, for each conversation, its ``blank``, ``duplicate`` and
    ``truncated`` turns (each turn counts for its first fault), the ``illegal``
    pairs of neighbouring roles, the ``cost`` of the repair and its edits as
    ``audit``.  The second has the turns that remain or were inserted, with
    ``place`` (an array that sorts them), ``role`` and ``text``.

    Turns are taken by ``order``, NULL first, equal ones as they come.  A NULL
    role or text counts as one space, and a NULL conversation is one of its own.
    Roles are told by their first letter; an empty role is none.  Neither
    table has a row for an empty input.
    """
    said = [F.coalesce(F.col(c), F.lit(" ")) for c in (role, text)]
    conv = F.coalesce(F.col(conversation).cast("string"), F.lit(""))
    named = F.concat(*[F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in (conv, said[0])], F.col(conversation).isNull().cast("string"), said[1])
    message = F.unhex(F.sha2(named, 256)).alias("message")
    trimmed = F.rtrim(said[1], F.lit(SPACE))
    fault = F.when(trimmed == "", BLANK).when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    seen = checkpointed(
        turns.select(F.col(conversation).alias("conv"), F.col(order).alias("at"), message, F.rpad(F.substring(said[0], 1, 1), 1, " ").alias("initial"), fault.alias("fault"))
    ).withColumn("row", F.monotonically_increasing_id())

    # The first of equal turns has a row number that no other turn has, so finding it again meets no hot key.
    first = seen.groupBy("message").agg(F.min(F.struct("at", "row")).alias("first")).select(F.col("first.row").alias("row"), F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("is_first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    judged = seen.join(first, "row", "left").select("conv", "at", "row", "message", "initial", fault.alias("fault"))
    keys = [F.col("conv").asc_nulls_first(), F.col("at").asc_nulls_first(), F.col("row")]
    ordered = judged.repartitionByRange(*keys).sortWithinPartitions(*keys).select("conv", "message", "initial", "fault")
    kind = ordered.schema["conv"].dataType.simpleString()
    pieces = checkpointed(
        ordered.mapInArrow(partial(_solved, piece_turns=PIECE_TURNS), f"conv {kind}, piece bigint, initials string, faults string, illegal bigint, messages array<binary>, ways {WAYS}")
    )

    whole = pieces.where("size(ways) = 1").select("conv", "piece", "illegal", F.col("ways")[0]["entry"].alias("entry"), F.col("ways")[0]["cost"].alias("cost"), F.col("ways")[0]["audit"].alias("audit"))
    cut = pieces.where("size(ways) > 1").select("conv", "piece", "initials", "illegal", "ways")
    chained = checkpointed(cut.repartition("conv").sortWithinPartitions("conv", "piece").mapInArrow(_chained, whole.schema))
    edited = whole.unionByName(chained)
    faults = pieces.groupBy("conv").agg(*[F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(f), F.lit("")))).alias(c) for f, c in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))])
    costs = edited.groupBy("conv").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(F.array_sort(F.collect_list(F.struct("piece", "audit")))["audit"], "").alias("audit"))
    plans = faults.unionByName(costs, True).groupBy(F.col("conv").alias(conversation)).agg(*[F.max(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")])

    inside = pieces.where("size(ways) = 1").select("conv", "piece", "initials", "messages", F.col("ways")[0]["entry"].alias("entry"), F.col("ways")[0]["audit"].alias("audit"))
    again = join_small(pieces.where("size(ways) > 1").select("conv", "piece", "initials", "messages"), chained.select("piece", "entry", "audit"), on="piece").select(inside.columns)
    left = checkpointed(inside.unionByName(again).mapInArrow(_applied, f"conv {kind}, piece bigint, i int, new_role string, message binary"))
    texts = turns.groupBy(message).agg(F.first(F.struct(said[0].alias("role"), said[1].alias("text"))).alias("said"))
    turn = [F.col("conv").alias(conversation), F.array("piece", "i").alias("place")]
    kept = left.join(texts, "message").select(*turn, F.coalesce("new_role", "said.role").alias("role"), "said.text")
    # Inserted turns have no text to look up; in the join they would all meet in one task.
    inserted = left.where(F.col("message").isNull()).select(*turn, F.col("new_role").alias("role"), F.lit("").alias("text"))
    return plans, kept.unionByName(inserted)


def digest_turns(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's turns by ``place``, as ``role:text`` in lines; read as a stream, never held whole."""
    line = F.concat("role", F.lit(":"), "text").alias("line")
    ordered = turns.select(conversation, "place", line).repartition(conversation).sortWithinPartitions(conversation, "place").select(conversation, "line")

    def run(batches):
        current, done, kinds = None, None, []
        names = [conversation, "repaired_sha256"]
        for batch in batches:
            found, kinds = [], [batch.schema.field(0).type, pa.string()]
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if done is None or conv != current:
                    if done is not None:
                        found.append((current, done.hexdigest()))
                    current, done = conv, hashlib.sha256()
                else:
                    done.update(b"\n")
                done.update(line.as_buffer())
            yield _batch(found, kinds, names)
        if done is not None:
            yield _batch([(current, done.hexdigest())], kinds, names)

    return ordered.mapInArrow(run, T.StructType([ordered.schema[conversation], T.StructField("repaired_sha256", T.StringType())]))


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def _solved(batches, piece_turns: int):
    """Cut the sorted turns into pieces and search each; those at the edges of the partition stay open."""
    way = pa.struct([("entry", pa.string()), ("aim", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.binary()), pa.list_(way)]
    names = ["conv", "piece", "initials", "faults", "illegal", "messages", "ways"]
    number = TaskContext.get().partitionId() << 33
    conv, turns, opened, found = None, [], True, []

    def finish(still_open: bool) -> None:
        """An open piece has several ways, a whole conversation only one."""
        nonlocal number
        initials, faults = ("".join(t[i] for t in turns) for i in (1, 2))
        ends = [(e, a) for e in NEXT for a in (*NEXT, CLOSED)] if still_open else [(START, CLOSED)]
        ways = [{"entry": e, "aim": a, "cost": w[0], "audit": w[1]} for e, a in ends if (w := cheapest(initials, faults, e, a))]
        illegal = sum(a + b not in LEGAL for a, b in pairwise(initials))
        found.append((conv, number, initials, faults, illegal, [t[0] for t in turns], ways))
        number += 1
        turns.clear()

    for batch in batches:
        kinds[:-6] = [batch.schema.field(0).type]
        for other, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns and other != conv:
                finish(opened)
                opened = False
            elif len(turns) == piece_turns:
                finish(True)
                opened = True
            conv = other
            turns.append(turn)
        yield _batch(found, kinds, names)
        found.clear()
    if turns:
        finish(True)
        yield _batch(found, kinds, names)


def _chained(batches):
    """Choose one way through each piece of a conversation, so that all together are cheapest.

    Edits are compared without joining them: those of a piece end with a turn, so
    chains that reach the same turn never differ by further edits only, and the
    order of their beginnings decides.
    """
    names, kinds = ["conv", "piece", "illegal", "entry", "cost", "audit"], []
    # By the state after the last piece: cost, rank among the chains' edits, and the chosen pieces as nested pairs.
    first = {START: (0, 0, None)}
    conv, chains, closed, last = None, first, None, ""

    def chosen():
        chain, found = closed[-1], []
        while chain:
            chain, piece = chain
            found.append((conv, *piece))
        return found

    for batch in batches:
        rows, kinds = [], [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        for other, piece, initials, illegal, ways in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if closed and other != conv:
                rows += chosen()
                chains, last = first, ""
            conv, illegal, onward = other, illegal + (last != "" and last + initials[0] not in LEGAL), {}
            for way in (w for w in ways if w["entry"] in chains):
                cost, rank, before = chains[way["entry"]]
                chain = cost + way["cost"], (rank, way["audit"]), (before, (piece, illegal, way["entry"], way["cost"], way["audit"]))
                onward[way["aim"]] = min(chain, onward.get(way["aim"], chain), key=lambda c: c[:2])
            closed, last = onward.pop(CLOSED), initials[-1]
            ranks = sorted({c[1] for c in onward.values()})
            chains = {state: (cost, ranks.index(edits), pieces) for state, (cost, edits, pieces) in onward.items()}
        yield _batch(rows, kinds, names)
    if closed:
        yield _batch(chosen(), kinds, names)


def _applied(batches):
    """The turns that the edits leave: their new role, if any, and whose text they have, if any."""
    names = ["conv", "piece", "i", "new_role", "message"]
    for batch in batches:
        rows, kinds = [], [batch.schema.field(0).type, pa.int64(), pa.int32(), pa.string(), pa.binary()]
        for conv, piece, initials, messages, state, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            at = 0
            for i, letter in enumerate(audit):
                if letter != "D":
                    state = initials[at] if letter == "K" else NEXT[state]
                    rows.append((conv, piece, i, None if letter == "K" else ROLES[state], None if letter == "I" else messages[at]))
                at += letter != "I"
        for start in range(0, len(rows), ROWS_AT_ONCE):
            yield _batch(rows[start : start + ROWS_AT_ONCE], kinds, names)
