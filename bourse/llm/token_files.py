"""Token ids in compact files, and back.

Ids are ranked by how often the whole corpus uses them, and each rank is
stored in as few bytes as it needs (one to four).  The byte counts, two bits
each, stand apart from the bytes, so numpy decodes a block by table lookup
instead of a loop.  Files follow the order of document ids, or of other columns.

A file is a sequence of blocks: a header (documents, tokens, bytes of data),
then for each document its id, whether the id is set, and its number of
tokens, then the control bytes and the data bytes.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bourse.llm.storage import file_system, new_file, stored
from bourse.llm.words import Words, byte_classes, small_batches
from bourse.session import fresh_scratch
from bourse.sources.tables import read_landed

TOKENS = "doc_id long, n_tokens long, ids binary"
MANIFEST = "file string, part int, tokens long"
BLOCK = 1 << 20

_HEADER = "<QQQ"
#: Bytes of each of the four values that a control byte describes.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[:len(values)] = extra
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The integers that `pack` was given."""
    sizes = _SIZES[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    words = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return words[starts] & _MASKS[sizes]


class Encoder:
    """Encodes text columns with a tokenizer file.

    A tokenizer that lower-cases, drops white space and never joins a letter
    with punctuation gives a text the ids of its pieces, one after another; then
    each different piece is encoded once and kept in a table of fixed size.  Any
    other tokenizer gets whole texts, as do texts that spell a special token.
    """

    SLOTS, POOL = 1 << 21, 1 << 24
    NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    #: White space 0, ASCII letters and digits 1, apostrophe 2, other ASCII 3, the rest 4.
    CLASSES = byte_classes((0x00, 0x7F, 3), (0x80, 0xFF, 4), (0x30, 0x39, 1), (0x41, 0x5A, 1), (0x61, 0x7A, 1),
                           (0x27, 0x27, 2), (0x20, 0x20, 0), (0x09, 0x0D, 0))
    CUTS = np.zeros((5, 5), dtype=bool)
    CUTS[1, 2] = CUTS[1, 3] = CUTS[3, 1] = True

    _made: dict[str, Encoder] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        self.in_pieces = ((parts["normalizer"] or {}).get("normalizers") == self.NORMALIZERS
                          and splits[0].get("pattern") == {"Regex": self.PATTERN})
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.keys = np.zeros(self.SLOTS, dtype=np.uint64)
        self.starts = np.zeros(self.SLOTS, dtype=np.int64)
        self.lengths = np.zeros(self.SLOTS, dtype=np.int32)
        self.pool, self.used = np.zeros(self.POOL, dtype=np.uint32), 0

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The process's encoder for a file, with all it has kept."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def piece(self, piece: bytes) -> list[int]:
        if piece.isalpha():
            return [token.id for token in self.tokenizer.model.tokenize(piece.decode().lower())]
        return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each row has; a null text has none."""
        if not self.in_pieces:
            found = self.whole(column.fill_null("").to_pylist())
            return np.array([i for ids in found for i in ids], dtype=np.uint32), np.array([*map(len, found)], dtype=np.int64)
        special = np.zeros(len(column), dtype=bool)
        for token in self.special:
            special |= pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)
        if not special.any():
            return self._in_pieces(column)
        ids, counts = self._in_pieces(pc.if_else(pa.array(special), "", column))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for row, found in zip(np.flatnonzero(special), self.whole(column.filter(pa.array(special)).to_pylist())):
            parts[row], counts[row] = np.array(found, dtype=np.uint32), len(found)
        return np.concatenate(parts), counts

    def _in_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(column, self.CLASSES, self.CUTS)
        slots = (words.hashes % np.uint64(self.SLOTS)).astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != words.hashes)
        keys, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
        data, first = words.data.tobytes(), new[first]
        ids = [self.piece(data[a:b + 1]) for a, b in zip(words.first[first].tolist(), words.last[first].tolist())]
        lengths = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        flat = np.fromiter((i for piece in ids for i in piece), dtype=np.uint32, count=int(lengths.sum()))
        if self.used + len(flat) > len(self.pool):
            self.keys[:], self.used = 0, 0
            self.pool = np.zeros(max(self.POOL, 4 * len(data)), dtype=np.uint32)
            return self._in_pieces(column)
        starts = self.used + np.cumsum(lengths) - lengths
        self.pool[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        all_starts, all_lengths = self.starts[slots], self.lengths[slots].astype(np.int64)
        all_starts[new], all_lengths[new] = starts[which], lengths[which]
        kept = slots[first]
        self.keys[kept], self.starts[kept], self.lengths[kept] = keys, starts, lengths
        ends = np.cumsum(all_lengths)
        from_pool = np.repeat(all_starts - ends + all_lengths, all_lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.pool[from_pool], np.diff(np.concatenate([[0], ends])[words.rows])


def _binaries(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each row from all rows' items."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * flat.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(flat.tobytes())]).cast(pa.binary())


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, item: str, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`TOKENS` of every whole text, `end_id` last, and the columns in `order` as _order;
    ids are items of numpy type `item`."""
    docs = docs.select("doc_id", "text", F.struct(*(F.col(name).alias(f"_{i}") for i, name in enumerate(order))).alias("_order"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        for batch in small_batches(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(item)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts + 1), _binaries(ids, counts + 1), batch.column("_order")],
                ["doc_id", "n_tokens", "ids", "_order"])

    return docs.mapInArrow(encode, f"{TOKENS}, _order {docs.schema['_order'].dataType.simpleString()}")


def by_frequency(tokens: DataFrame, item: str) -> np.ndarray:
    """All ids in use, most frequent first; no more than the vocabulary has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=item)
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "uses"])

    uses = tokens.select("ids").mapInArrow(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    return np.array([row.id for row in uses.orderBy(F.desc("uses"), "id").select("id").collect()], dtype=np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Encode `docs` (doc_id, text) into files under `folder` and return the `MANIFEST`.

    Documents are written sorted by the columns in `order`, nulls first.

    `tokenizer` is a file that every executor has at this path.  A null or empty
    text is the end id alone.  Other columns are ignored.  No documents give no files.
    """
    item = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    tokens = stored(tokenized(docs, tokenizer, end_id, item, order), "token-ids")
    ids = by_frequency(tokens, item)
    ranks = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint32)
    ranks[ids] = np.arange(len(ids))
    shared = docs.sparkSession.sparkContext.broadcast((ids, ranks))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, ranks = shared.value
        name = file = None
        total = size = 0
        block: list[tuple] = []

        def end_block() -> None:
            doc_ids, counts, values = zip(*block)
            control, data = pack(ranks[np.frombuffer(b"".join(values), dtype=item)])
            file.write(struct.pack(_HEADER, len(block), sum(counts), len(data))
                       + np.array([i or 0 for i in doc_ids], dtype="<i8").tobytes()
                       + bytes(i is not None for i in doc_ids) + np.array(counts, dtype="<i8").tobytes() + control + data)
            block.clear()

        for batch in batches:
            for row in zip(*(batch.column(column).to_pylist() for column in ("doc_id", "n_tokens", "ids"))):
                if file is None:
                    name = new_file(folder, ".tokens")
                    files, path = file_system(name)
                    file = files.open_output_stream(path, compression=None)
                    file.write(struct.pack("<Q", len(ids)) + ids.astype("<u4").tobytes())
                block.append(row)
                total, size = total + row[1], size + row[1]
                if size >= BLOCK:
                    end_block()
                    size = 0
        if file is not None:
            if block:
                end_block()
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              pa.array([total])], ["file", "part", "tokens"])

    by = [f"_order._{i}" for i in range(len(order))]
    ordered = tokens.repartitionByRange(*by).sortWithinPartitions(*by).drop("_order")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids, as
    little-endian unsigned 32-bit integers, of every document in the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, before in ((row["file"], row["before"]) for batch in batches for row in batch.to_pylist()):
            files, path = file_system(name)
            with files.open_input_stream(path, compression=None) as file:
                ids = np.frombuffer(file.read(4 * struct.unpack("<Q", file.read(8))[0]), dtype="<u4")
                while header := file.read(struct.calcsize(_HEADER)):
                    docs, tokens, size = struct.unpack(_HEADER, header)
                    doc_ids = np.frombuffer(file.read(8 * docs), dtype="<i8")
                    unset = np.frombuffer(file.read(docs), dtype=np.uint8) == 0
                    counts = np.frombuffer(file.read(8 * docs), dtype="<i8")
                    values = ids[unpack(file.read(-(-tokens // 4)), file.read(size), tokens)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=unset), pa.array(before + np.cumsum(counts) - counts), pa.array(counts),
                         _binaries(values, counts)], ["doc_id", "start", "n_tokens", "ids"])
                    before += tokens

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    # The manifest is small, what its rows stand for is not: a task for each file or so.
    return placed.repartition(max(1, manifest.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer: str | None = None, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Write the token files of `docs`, sorted by `order`, and report every document as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(docs, fresh_scratch(docs.sparkSession, "token-files"), tokenizer, end_id=2, order=order)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, as read back."""
    return token_digests(read_landed(spark, root, "documents"))
