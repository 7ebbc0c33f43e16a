"""Repair the structure of conversations with the cheapest edits.

A sound conversation is one system message at most, then pairs of a user's and an assistant's
message. The edits that lead there are paths through a lattice of (messages read, last role
written). Two searches, one from each end, run until no cheaper or equally cheap path can be
left; of the cheapest ones, that with the least string of edits is taken.

Conversations are cut into parts of a bounded size, so a very long one is spread over many tasks.
For each of its parts the best edits are found for every role before and after it, and
one pass over these tables picks the way through.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from heapq import heappop, heappush

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.tables import map_rows, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
# What was written last: nothing, or a message of the system, a user or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
ROWS_PER_PART, CHARS_PER_PART = 1000, 4_000_000
BLANK = " \t\n\x0b\x0c\r"

_MESSAGES = "array<struct<turn:long,role:string,text:string>>"
_PARTS = "part long, whole boolean, messages " + _MESSAGES
_REPAIRED = ("part long, whole boolean, edits string, cost long, blank long, duplicate long, "
             "truncated long, illegal long, turns long, first struct<turn:long,role:string>, "
             "last struct<turn:long,role:string>, messages array<struct<role:string,text:string>>")


def _steps(row: str | None):
    """``(edit, from, to, cost)`` of all edits that read ``row``, or that read nothing if None.

    A row is the initial of its role, a capital if its text is truncated, or ``x`` if it must go.
    """
    if row is None:
        return [(INSERT, a, b, COST[INSERT]) for (a, c), b in NEXT.items() if c in ROLES]
    steps = [(DELETE, s, s, COST[DELETE]) for s in range(4)]
    if row != "x":
        more = TRUNCATED_COST if row.isupper() else 0
        steps += [(REROLE, a, b, COST[REROLE] + more) for (a, c), b in NEXT.items() if c in ROLES]
        steps += [(KEEP, a, b, COST[KEEP] + more) for (a, c), b in NEXT.items() if c == row.lower()]
    return steps


_STEPS = {row: _steps(row) for row in (None, *"suaoSUAOx")}


@lru_cache(100_000)
def cheapest_edits(rows: str, start: int = START, ends: tuple[int, ...] = ENDS):
    """``(cost, edits, end)`` of the least of the cheapest paths over ``rows``; None without any."""
    size = len(rows)
    # By direction: the best label of every node, the finished nodes, and a heap. Steps without
    # a cost always read a row, so nodes of one cost are finished in the order of their rows.
    labels = [{(0, start): (0, "")}, {(size, s): (0, "") for s in ends}]
    done, heaps = [{}, {}], [[(0, 0, start)], [(0, 0, s) for s in ends]]
    best = None

    def crossing(node, other, edit, cost):
        nonlocal best
        (a, before), (b, after) = done[0][node], done[1][other]
        found = (a + cost + b, before + edit + after)
        best = found if best is None else min(best, found)

    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        way = 0 if heaps[0][0] <= heaps[1][0] else 1
        _, read, state = heappop(heaps[way])
        node = (read if way == 0 else size - read, state)
        if node in done[way]:
            continue
        cost, edits = done[way][node] = labels[way][node]
        if node in done[1 - way]:
            crossing(node, node, "", 0)
        at = node[0]
        row = rows[at:at + 1] if way == 0 else rows[at - 1:at] if at else ""
        for step, moved in ((None, 0), *(((row, 1),) if row else ())):
            for edit, a, b, more in _STEPS[step]:
                if (a if way == 0 else b) != state:
                    continue
                other = (at + moved, b) if way == 0 else (at - moved, a)
                if other in done[1 - way]:
                    crossing(*((node, other) if way == 0 else (other, node)), edit, more)
                if other in done[way]:
                    continue
                label = (cost + more, edits + edit if way == 0 else edit + edits)
                if other not in labels[way] or label < labels[way][other]:
                    labels[way][other] = label
                    heappush(heaps[way], (label[0], read + moved, other[1]))
    return best and (*best, _end_of(rows, best[1], start))


def _end_of(rows: str, edits: str, state: int) -> int:
    for _, state, _ in _written(rows, edits, state):
        pass
    return state


def _written(rows: str, edits: str, state: int):
    """``(row read or None, state, new role or None if kept)`` for every message that is written,
    and ``(row, state, "")`` for those deleted."""
    at = 0
    for edit in edits:
        if edit == DELETE:
            yield at, state, ""
        else:
            initial = rows[at].lower() if edit == KEEP else "a" if state == USER else "u"
            state = NEXT[state, initial]
            yield None if edit == INSERT else at, state, None if edit == KEEP else ROLES[initial]
        at += edit != INSERT


def _cut(batches, rows_per_part: int):
    """Sorted messages as parts of conversations. ``whole`` ones have no other part."""
    part, number = [], TaskContext.get().partitionId() << 33
    current, chars, opened = None, 0, False  # opened: the conversation may have begun before

    def closed(whole):
        nonlocal part, number, chars
        row = {"conv": current, "part": number, "whole": whole, "messages": part}
        part, number, chars = [], number + 1, 0
        return row

    first = True
    for batch in batches:
        out = []
        for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if part and conv != current:
                out.append(closed(not opened))
                opened = False
            elif part and (len(part) >= rows_per_part or chars >= CHARS_PER_PART):
                out.append(closed(False))
                opened = True
            opened, first, current = opened or first, False, conv
            part.append({"turn": turn, "role": role, "text": text})
            chars += len(text)
        yield out
    yield [closed(False)] if part else []


def _row_codes(messages, seen=frozenset()):
    """A letter for each message, see :func:`_steps`, and how often each fault comes first."""
    seen, codes, faults = set(seen), [], [0, 0, 0]
    for m in messages:
        text, initial = m["text"].rstrip(BLANK), m["role"][:1]
        key = _digest(m)
        fault = 0 if not text else 1 if key in seen else 2 if text[-1] not in ".!?" else None
        seen.add(key)
        if fault is not None:
            faults[fault] += 1
        code = initial if initial and initial in "sua" else "o"
        codes.append("x" if fault in (0, 1) else code.upper() if fault == 2 else code)
    return "".join(codes), faults


def _digest(message) -> bytes:
    role = message["role"].encode()
    return hashlib.md5(b"%d:%s%s" % (len(role), role, message["text"].encode())).digest()


def _repaired(row, codes, faults, cost, edits, state):
    messages = row["messages"]
    initials = [m["role"][:1] for m in messages]
    turns = [m["turn"] for m in messages if m["turn"] is not None]
    written = [{"role": messages[at]["role"] if role is None else role,
                "text": "" if at is None else messages[at]["text"]}
               for at, _, role in _written(codes, edits, state) if role != ""]
    return {"conv": row["conv"], "part": row["part"], "whole": row["whole"], "edits": edits, "cost": cost,
            "blank": faults[0], "duplicate": faults[1], "truncated": faults[2],
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "turns": len(set(turns)),
            "first": {"turn": turns[0] if turns else None, "role": initials[0]},
            "last": {"turn": turns[-1] if turns else None, "role": initials[-1]},
            "messages": written}


def repair_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Repaired conversations with what was wrong, one row per part of a conversation.

    Messages are read by turn, null turns first, then by role and text. Null roles and texts
    are empty. Blank messages and repeats of an earlier one are deleted. ``edits`` has one letter
    per edit: K(eep), R(erole), D(elete), I(nsert an empty message). ``messages`` are those left.
    Parts are in order of ``part``; nearly all conversations have one. :func:`conversation_report`
    adds them up.
    """
    of_conv = f"conv {messages.schema[conv_col].dataType.simpleString()}, "
    order = ["conv", F.asc_nulls_first("turn"), "role", "text", "source"]
    rows = messages.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                           F.coalesce(role_col, F.lit("")).alias("role"),
                           F.coalesce(text_col, F.lit("")).alias("text"),
                           F.monotonically_increasing_id().alias("source"))
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("source")
    parts = stored(map_rows(in_order, lambda batches: _cut(batches, rows_per_part),
                             of_conv + _PARTS), "conversation-parts")

    def repair_whole(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                codes, faults = _row_codes(row["messages"])
                cost, edits, _ = cheapest_edits(codes)
                out.append(_repaired(row, codes, faults, cost, edits, START))
            yield out

    done = map_rows(parts.where("whole"), repair_whole, of_conv + _REPAIRED)
    return done.union(_repair_parts(parts.where("NOT whole"), of_conv))


def _repair_parts(parts: DataFrame, of_conv: str) -> DataFrame:
    """Repaired parts of conversations that have, or may have, more than one."""
    def digests(batches):
        for batch in batches:
            yield [{"conv": row["conv"], "part": row["part"], "digest": digest}
                   for row in batch.to_pylist() for digest in {_digest(m) for m in row["messages"]}]

    held = stored(map_rows(parts, digests, of_conv + "part long, digest binary"), "message-digests")
    earliest = held.groupBy("conv", "digest").agg(F.min("part").alias("earliest"))
    again = (held.join(earliest, ["conv", "digest"]).where("part > earliest")
             .groupBy("part").agg(F.collect_set("digest").alias("seen")))
    known = stored(parts.join(again, "part", "left").select("conv", "part", "whole", "messages", "seen"),
                   "known-parts")

    def tables(batches):
        for batch in batches:
            yield [{"conv": row["conv"], "part": row["part"], "start": a, "end": b,
                    "cost": found[0], "edits": found[1]}
                   for row in batch.to_pylist()
                   for codes in [_row_codes(row["messages"], row["seen"] or ())[0]]
                   for a in range(4) for b in range(4)
                   if (found := cheapest_edits(codes, a, (b,)))]

    columns = of_conv + "part long, start int, `end` int, cost long, edits string"
    ways = (map_rows(known, tables, columns).repartition("conv")
            .sortWithinPartitions("conv", "part"))
    chosen = map_rows(ways, _best_way, "part long, start int, cost long, edits string")

    def repair(batches):
        for batch in batches:
            yield [_repaired(row, *_row_codes(row["messages"], row["seen"] or ()), row["cost"],
                             row["edits"], row["start"]) for row in batch.to_pylist()]

    return map_rows(known.join(chosen, "part"), repair, of_conv + _REPAIRED)


def _best_way(batches):
    """For every conversation the way through its parts with the least cost, then edits."""
    current, part, best, coming = None, None, {}, {}
    fresh = {START: (0, "", None)}

    def finish():
        at = min((best[s] for s in ENDS if s in best), key=lambda x: x[:2])[2]
        while at:
            before, row = at
            yield {k: row[k] for k in ("part", "start", "cost", "edits")}
            at = before

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["part"] != part:
                best = coming or best
                if part is None or row["conv"] != current:
                    out += finish() if part is not None else []
                    best = fresh
                current, part, coming = row["conv"], row["part"], {}
            if row["start"] in best:
                cost, edits, way = best[row["start"]]
                label = (cost + row["cost"], edits + row["edits"], (way, row))
                if row["end"] not in coming or label[:2] < coming[row["end"]][:2]:
                    coming[row["end"]] = label
        yield out
    best = coming
    yield list(finish()) if part is not None else []


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`.

    ``(conv, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``: missing
    turns, messages by their first fault, neighbours whose roles don't follow each other, the cost
    and letters of all edits, and a digest of the repaired messages as lines ``role:text``. Parts are
    read one after another, so only the letters of a long conversation are held at once.
    """
    sums = ("blank", "duplicate", "truncated", "illegal", "cost")

    def report(batches):
        total = None

        def finish():
            gaps = total["high"] - total["low"] + 1 - total["turns"] if total["turns"] else 0
            return {**{k: total[k] for k in ("conv", *sums)}, "gaps": gaps,
                    "audit": "".join(total["audit"]), "repaired_sha256": total["sha"].hexdigest()}

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if total is None or row["conv"] != total["conv"]:
                    out += [finish()] if total else []
                    total = {"conv": row["conv"], "turns": 0, "low": None, "high": None, "role": None,
                             "audit": [], "sha": hashlib.sha256(), "lines": 0, **dict.fromkeys(sums, 0)}
                for name in sums:
                    total[name] += row[name]
                first, last = row["first"], row["last"]
                if total["role"] is not None:
                    total["illegal"] += total["role"] + first["role"] not in ("su", "ua", "au")
                total["role"] = last["role"]
                if row["turns"]:
                    total["turns"] += row["turns"] - (first["turn"] == total["high"])
                    total["low"] = first["turn"] if total["low"] is None else total["low"]
                    total["high"] = last["turn"]
                total["audit"].append(row["edits"])
                for m in row["messages"]:
                    line = f"{m['role']}:{m['text']}"
                    total["sha"].update((("\n" if total["lines"] else "") + line).encode())
                    total["lines"] += 1
            yield out
        yield [finish()] if total else []

    kind = repaired.schema["conv"].dataType.simpleString()
    columns = (f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string, repaired_sha256 string")
    others = repaired.where("NOT whole").repartition("conv").sortWithinPartitions("conv", "part")
    return map_rows(repaired.where("whole"), report, columns).union(
        map_rows(others, report, columns))
