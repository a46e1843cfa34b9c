import hashlib
import heapq
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest

from tessera.llm import conversations, jobs

SPACE = " \t\n\x0b\f\r"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def judge(rows):
    """Each turn's first fault, in words."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def repaired(rows):
    """The cheapest repair by trying everything in order of cost and letters: cost, edits and turns."""
    faults = judge(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, turns = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            return cost, audit, turns
        if (at, state) in done:
            continue
        done.add((at, state))
        new = {"u": "user", "a": "assistant"}[FOLLOWS[state]]
        heapq.heappush(heap, (cost + 2, audit + "I", at, new[0], (*turns, f"{new}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, turns))
            if faults[at] in ("", "truncated"):
                extra = faults[at] == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, new[0], (*turns, f"{new}:{text}")))
                if role[:1] == FOLLOWS[state] or role[:1] == "s" and not state:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*turns, f"{role}:{text}")))


def made_up(count, longest, seed):
    """Made-up chats of short texts, so that turns repeat, end nowhere or say nothing."""
    rng = random.Random(seed)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "Why?", "and then", " ", "", None, "No! \n", "a.\x85", "é"]
    rows = []
    for conv in range(count):
        for turn in range(rng.randrange(longest)):
            text = rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}."
            rows.append((conv or None, turn if rng.random() < 0.95 else None, rng.choice(roles), text))
    return rows


def grouped(rows):
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn, " " if role is None else role, " " if text is None else text))
    return {conv: sorted(turns, key=lambda t: -1 if t[0] is None else t[0]) for conv, turns in groups.items()}


def summary(rows):
    faults, (cost, audit, turns) = judge(rows), repaired(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest()


@pytest.mark.parametrize("piece, longest, parts", [(512, 9, 3), (4, 40, 8), (1, 12, 2)])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, piece, longest, parts):
    rows = made_up(60, longest, piece)
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece)
    # One partition keeps the order of turns that share a number.
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        plans, left = conversations.repair(turns)
        digests = {r.conv_id: r.repaired_sha256 for r in conversations.digest_turns(left).collect()}
        found = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in plans.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found == {conv: summary(turns) for conv, turns in grouped(rows).items()}


def test_job_damages_and_repairs_every_conversation(spark, scratch):
    rows = made_up(300, 9, 7)
    spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").coalesce(1).write.parquet(f"{scratch}/conversations.parquet")
    damaged = []
    for conv, turn, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        kind = zlib.crc32(":".join(" " if v is None else str(v) for v in (conv, turn)).encode()) % 20
        text = {1: "", 2: text.translate(dict.fromkeys(map(ord, ".!?")))}.get(kind, text)
        damaged += [(conv, turn, "user" if kind == 4 else role, text)] * {0: 0, 3: 2}.get(kind, 1)
    after = grouped(damaged)
    expected = {conv: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for conv, *_ in rows}
    for conv, turns in after.items():
        numbers = [t for t, *_ in turns if t is not None]
        expected[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *summary(turns))
    assert {r.conv_id: tuple(r[1:]) for r in jobs.repaired_conversations(spark, scratch).collect()} == expected


def test_empty_table(spark):
    plans, left = conversations.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert plans.count() == left.count() == conversations.digest_turns(left).count() == 0
