"""Repair of conversations whose messages are lost, repeated, cut or under the wrong role.

A sound conversation is an optional system message and then pairs of a user and
an assistant message.  Every way to get there is a path through a lattice: a
node says how many messages are dealt with and whose turn it is, an arc is an
edit with a whole cost.  The auction algorithm finds the cheapest path: a path
grows along the arc that its last node finds cheapest, and shrinks when that
node must raise its price.  The final prices are the costs still to come, so
the arcs that fit them exactly are those of all cheapest paths; of these, the
one whose letters come first is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an edit costs: delete, insert or keep a message, or give it another role.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: Extra cost of a message that stays although its text breaks off.
CUT_COST = 1

# Whose message came last: nobody's, the system's, the user's or the assistant's.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_ROLES = {"u": "user", "a": "assistant"}
_SOUND = {"su", "ua", "au"}
_CHARACTER = re.compile(r"[^\x20\x09-\x0D]")
_END = "end"
REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "messages array<struct<role: string, text: string>>")


def _arcs(codes: str, node: tuple[int, str]) -> list[tuple[str, int, object]]:
    """The edits possible at a node: letter, cost and the node they lead to.  A code is a
    role's initial, in upper case if the text breaks off, or `-` for a message that must go."""
    at, last = node
    answer = "a" if last == "u" else "u"
    arcs = [("I", COSTS["I"], (at, answer))]
    if at == len(codes):
        return arcs + [("", 0, _END)] * (last in ("", "a"))
    code = codes[at]
    arcs.append(("D", COSTS["D"], (at + 1, last)))
    if code != "-":
        extra = CUT_COST * code.isupper()
        arcs.append(("R", COSTS["R"] + extra, (at + 1, answer)))
        if code.lower() in _NEXT[last]:
            arcs.append(("K", COSTS["K"] + extra, (at + 1, code.lower())))
    return arcs


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits.

    Every node starts a path once, the last ones first.  A path is done where it meets
    a node that started one before, whose price is final, so the work grows with the
    number of messages.
    """
    arcs = {(at, last): _arcs(codes, (at, last)) for at in range(len(codes), -1, -1) for last in _NEXT}
    prices: dict[object, int] = dict.fromkeys([*arcs, _END], 0)
    final = {_END}
    for start in arcs:
        path = [start]
        while path[-1] not in final:
            node = path[-1]
            price, follower = min(((cost + prices[to], to) for _, cost, to in arcs[node]), key=lambda found: found[0])
            if prices[node] < price:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            else:
                path.append(follower)
        final.add(start)
    node, letters = (0, ""), []
    while node != _END:
        letter, node = min((letter, to) for letter, cost, to in arcs[node] if cost + prices[to] == prices[node])
        letters.append(letter)
    return prices[0, ""], "".join(letters)


def repair(messages: list[dict]) -> dict:
    """Faults of a conversation's ordered messages (turn, role, text) and the repaired ones, as `REPAIR` names them."""
    turns = [m["turn"] for m in messages if m["turn"] is not None]
    faults, codes, initials, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], [], set()
    for message in messages:
        role, text = message["role"] or "", message["text"] or ""
        characters = _CHARACTER.findall(text[-64:]) or _CHARACTER.findall(text)
        fault = ("blank" if not characters else "duplicate" if (role, text) in seen
                 else "truncated" if characters[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initials.append(role[:1] if role[:1] in ("s", "u", "a") else "x")
        codes.append("-" if fault in ("blank", "duplicate") else initials[-1].upper() if fault else initials[-1])
    cost, audit = cheapest_edits("".join(codes))
    repaired, left, last = [], iter(messages), ""
    for letter in audit:
        message = {"role": None, "text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        role = message["role"] if letter == "K" else _ROLES["a" if last == "u" else "u"]
        repaired.append({"role": role, "text": message["text"] or ""})
        last = role[:1]
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, **faults,
            "illegal": sum(a + b not in _SOUND for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "messages": repaired}


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of `messages` (conv_id, turn, role, text; others are
    ignored): how many turns are missing, how many messages are blank, repeated or
    broken off, how many neighbours are out of order, and the cheapest repair with
    its letters (`REPAIR`).

    Messages count by turn, nulls first, equal turns by role and text.  A null text is
    blank; a null, empty or unknown role has to be replaced.  Messages without a
    conv_id are one conversation.  Only the first fault of a message counts: blank,
    then repeated, then broken off.  One task repairs a conversation, so its
    messages must fit that task's memory.
    """
    keys = [F.col("turn").isNotNull().alias("dated"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*keys))).alias("_messages"))
    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {REPAIR}"

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [repair(m) for m in part.column("_messages").to_pylist()]
                columns = {name: [row[name] for row in rows] for name in rows[0]}
                kinds = {"audit": pa.string(), "messages": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
                yield pa.RecordBatch.from_pydict({"conv_id": part.column("conv_id")} | {
                    name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()})

    return whole.mapInArrow(repairs, schema)


def repair_digests(messages: DataFrame) -> DataFrame:
    """`repaired_conversations` with a digest of the repaired messages beside them."""
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    return repaired_conversations(messages).withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256))
