"""Chat records of any layout as training text with a loss mask.

A record's layout is known by its fingerprint, a hash of the nested paths of
its fields.  `LAYOUTS` says for each fingerprint where roles and texts are;
adding a layout takes a line there and no code.  Turns are then written
with control strings around them.  Such strings inside a text are escaped, so
a text can neither end its turn nor open another, and comes back unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.frames import with_values
from bourse.llm.storage import stored

#: Field paths of a layout, and its turns as (role, text); a role is a path or,
#: after "=", the role itself.  Turns with [] in their paths repeat for each item.
LAYOUTS = (
    (("role", "text"), (("role", "text"),)),
    (("role", "content"), (("role", "content"),)),
    (("from", "value"), (("from", "value"),)),
    (("message.author.role", "message.content"), (("message.author.role", "message.content"),)),
    (("prompt", "completion"), (("=user", "prompt"), ("=assistant", "completion"))),
    (("prompt", "response"), (("=user", "prompt"), ("=assistant", "response"))),
    (("instruction", "output"), (("=user", "instruction"), ("=assistant", "output"))),
    (("instruction", "input", "output"), (("=system", "instruction"), ("=user", "input"), ("=assistant", "output"))),
    (("messages[].role", "messages[].content"), (("messages[].role", "messages[].content"),)),
    (("conversations[].from", "conversations[].value"), (("conversations[].from", "conversations[].value"),)),
)
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role: string, text: string>>"

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Characters of formatted text in one stored row, unless a turn alone has more.
PIECE = 1 << 22


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves, with dots between names and [] for items of a list."""
    if isinstance(value, dict) and value:
        return {found for name, inner in value.items() for found in field_paths(inner, f"{path}.{name}" if path else name)}
    if isinstance(value, list) and value:
        return {found for inner in value for found in field_paths(inner, f"{path}[]")}
    return {path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _values(record: object, path: str) -> list:
    """What stands at a path: one value, or one for each item of a list in it."""
    found = [record]
    for name in path.replace("[]", ".[]").split("."):
        found = [item for value in found for item in value] if name == "[]" else [value[name] for value in found]
    return found


def read_turns(record: str, mappings: dict[str, tuple]) -> tuple[str | None, list[dict] | None]:
    """Fingerprint of a JSON record and its canonical turns.  The turns are None if no
    layout fits, an item lacks a field, or a role or text isn't one; the fingerprint
    is None too if the record isn't JSON."""
    try:
        value = json.loads(record)
        mark = fingerprint(field_paths(value))
    except (ValueError, RecursionError):
        return None, None
    turns = []
    try:
        for role, text in mappings.get(mark, ()):
            texts = _values(value, text)
            roles = [role[1:]] * len(texts) if role.startswith("=") else _values(value, role)
            turns += [{"role": ROLES.get(r, r) or "", "text": t or ""} for r, t in zip(roles, texts, strict=True)]
        "".join(part for turn in turns for part in turn.values()).encode()
    except (KeyError, TypeError, ValueError):
        return mark, None
    return mark, turns if mark in mappings else None


def canonical_turns(records: DataFrame, layouts: tuple = LAYOUTS) -> DataFrame:
    """`records` (record, a JSON text, and any others) with _layout, its fingerprint,
    and _turns, `TURNS`: null where the record is null or malformed or no layout fits it, so
    that such records can be counted and their layout added.  Null roles and texts are empty."""
    mappings = {fingerprint(paths): turns for paths, turns in layouts}
    out = records.withColumns({"_layout": F.lit(None).cast("string"), "_turns": F.lit(None).cast(TURNS)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, None) if record is None else read_turns(record, mappings)
                     for record in batch.column("record").to_pylist()]
            yield with_values(batch, _layout=pa.array([mark for mark, _ in found], pa.string()),
                              _turns=pa.array([turns for _, turns in found], batch.schema.field("_turns").type))

    return out.mapInArrow(read, out.schema)


def escape(text: str) -> str:
    """Put a backslash into every `<|`, and one more into every such escape."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as written, and where its text starts and ends in it."""
    head = START + escape(role).replace("\n", "<|newline|>") + "\n"
    text = escape(text)
    return head + text + END, len(head), len(head) + len(text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of all turns in formatted text."""
    return [(unescape(role.replace("<|newline|>", "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(turns: DataFrame) -> DataFrame:
    """Conversations as text: conv_id, piece, formatted and loss, the (start, end)
    spans of assistant texts in `formatted`, in characters.

    `turns` has conv_id, turn and _turns; turns that share a number are ordered by
    role and text, and a null number comes first.  A conversation is one row, or
    several pieces to be joined if it is longer than `PIECE`.  A row without turns adds
    none.  A null conv_id is a conversation of its own.
    """
    single = turns.select("conv_id", "turn", F.posexplode("_turns").alias("item", "said")).select(
        "conv_id", "turn", "item", "said.role", "said.text")
    ordered = single.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "item", "role", "text")
    names = ["conv_id", "piece", "formatted", "loss"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, piece, parts, loss, size, out, pending = (), 0, [], [], 0, [], 0

        def rows() -> pa.RecordBatch:
            columns = zip(*out)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int32(), pa.string(), spans))], names)

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if parts and ((conv_id,) != conversation or size >= PIECE):
                    out.append((*conversation, piece, "".join(parts), loss))
                    piece, parts, loss, size = piece + 1, [], [], 0
                if (conv_id,) != conversation:
                    conversation, piece = (conv_id,), 0
                written, start, end = format_turn(role, text)
                if role == "assistant":
                    loss.append({"start": size + start, "end": size + end})
                parts.append(written)
                size += len(written)
                pending += len(written)
                if pending >= PIECE and out:
                    yield rows()
                    out, pending = [], size
        if parts:
            out.append((*conversation, piece, "".join(parts), loss))
        if out:
            yield rows()

    return ordered.mapInArrow(
        write, "conv_id long, piece int, formatted string, loss array<struct<start: long, end: long>>")


def read_chats(chats: DataFrame) -> DataFrame:
    """Sizes and digests of each formatted conversation, taken from its text: conv_id,
    n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (all text under the loss mask, unescaped) and formatted_chars."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, out = (), []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["conv_id"],) != conversation:
                    if conversation:
                        out.append((*conversation, turns, said.hexdigest(), learned, loss.hexdigest(), size))
                    conversation, turns, learned, size = (row["conv_id"],), 0, 0, 0
                    said, loss = hashlib.sha256(), hashlib.sha256()
                for role, text in parse_turns(row["formatted"]):
                    said.update(f"{role}\n{text}\n".encode())
                    turns += 1
                for span in row["loss"]:
                    text = unescape(row["formatted"][span["start"]:span["end"]])
                    loss.update(text.encode())
                    learned += len(text)
                size += len(row["formatted"])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                out = []
        if conversation:
            out.append((*conversation, turns, said.hexdigest(), learned, loss.hexdigest(), size))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return chats.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format all records (conv_id, turn, record) and report every conversation as read back."""
    return read_chats(stored(format_chats(canonical_turns(records)), "chats"))
