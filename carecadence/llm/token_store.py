"""Token ids in compact binary files of patched frame-of-reference blocks.

A block holds 4,096 ids. Its least id is subtracted, the rest is packed at a width that
fits 99 in 100 of them, and the high parts of the others stand in an exception list. An
index of block starts lets a reader decode any stretch of ids by itself.

File: the magic bytes, the blocks, then a footer with the block starts and one entry per
document (id, whether it has one, number of ids), and last the footer's fixed-size head.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, count
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carecadence.llm.common import col

MAGIC = b"PFOR0001"
BLOCK = 4096
PERCENTILE = 99
#: Ids per file, and about how many a task decodes at once.
IDS_PER_FILE, IDS_AT_ONCE = 1 << 23, 1 << 19
#: Pieces a worker remembers, about 200 bytes each; a call of the library costs far more than a look-up.
REMEMBERED = 800_000
#: Bytes of text that are cut into pieces at once, and pieces per call of the library.
BYTES_AT_ONCE, PIECES_AT_ONCE = 1 << 23, 5000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Some letters, and all white space, for Arrow's regular expressions.
LETTER = r"[A-Za-z\x{DF}-\x{F6}\x{F8}-\x{FF}]"
WHITE = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_HEAD = struct.Struct("<IBH")
_TAIL = struct.Struct("<QQQ")
#: The encoder of this Python worker, by vocabulary; it remembers pieces from task to task.
_ENCODERS: dict[str, Callable[[pa.Array], pa.Array]] = {}


def pack_block(ids: np.ndarray) -> bytes:
    """Least id, width, exceptions; then the packed low bits, exception places and high parts."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype("<u4")
    fits = int(np.partition(rest, k := (len(rest) - 1) * PERCENTILE // 100)[k])
    width = max(fits.bit_length(), 1)
    places = np.flatnonzero(rest >> np.uint32(width - 1) >> np.uint32(1))
    high = (rest[places] >> np.uint32(width - 1) >> np.uint32(1)).astype("<u4")
    wide = rest.astype("<u2").view(np.uint8).reshape(-1, 2) if width <= 16 else rest.view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(wide, axis=1, bitorder="little")[:, :width]
    return b"".join((_HEAD.pack(least, width, len(places)), np.packbits(bits, bitorder="little").tobytes(),
                     places.astype("<u2").tobytes(), high.tobytes()))


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    """The ``n`` ids of the block that ``data`` begins with."""
    least, width, exceptions = _HEAD.unpack_from(data)
    at, size = _HEAD.size, -(-n * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little").reshape(n, width)
    room = np.zeros((n, 32 if width > 16 else 16), np.uint8)
    room[:, :width] = bits
    packed = np.packbits(room, axis=1, bitorder="little")
    ids = packed.view("<u4" if width > 16 else "<u2").ravel().astype(np.uint32)
    if exceptions:
        places = np.frombuffer(data, "<u2", exceptions, at + size)
        high = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
        ids[places] += high << np.uint32(width - 1) << np.uint32(1)
    return ids + np.uint32(least)


class Writer:
    """Writes documents to an open file, block by block, so it never holds more than one block of ids."""

    def __init__(self, out: BinaryIO):
        self.out, self.waiting, self.starts, self.at = out, bytearray(), [], len(MAGIC)
        self.doc_ids: list[int | None] = []
        self.sizes: list[int] = []
        self.n_tokens = 0
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document, given as little-endian 32-bit ids."""
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.n_tokens += len(ids) // 4
        self.waiting += ids
        if len(self.waiting) >= 4 * BLOCK:
            self._write_blocks(len(self.waiting) // 4 // BLOCK * BLOCK)

    def _write_blocks(self, n: int) -> None:
        ids = np.frombuffer(bytes(self.waiting[:4 * n]), "<u4")
        del self.waiting[:4 * n]
        for i in range(0, n, BLOCK):
            block = pack_block(ids[i:i + BLOCK])
            self.starts.append(self.at)
            self.at += len(block)
            self.out.write(block)

    def close(self) -> None:
        """Write what is left and the footer."""
        if self.waiting:
            self._write_blocks(len(self.waiting) // 4)
        self.out.write(b"".join((
            np.array(self.starts, "<u8").tobytes(), np.array([d or 0 for d in self.doc_ids], "<i8").tobytes(),
            np.array([d is not None for d in self.doc_ids], np.uint8).tobytes(), np.array(self.sizes, "<u8").tobytes(),
            _TAIL.pack(self.at, len(self.doc_ids), self.n_tokens))))


class Reader:
    """Reads an open file: its documents' ids and sizes at once, token ids only where asked for."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(0, 2) - _TAIL.size
        self.footer, n, self.n_tokens = _TAIL.unpack(self._read(end, _TAIL.size))
        footer, at = self._read(self.footer, end - self.footer), 8 * -(-self.n_tokens // BLOCK)
        self.starts = [*np.frombuffer(footer, "<u8", at // 8).tolist(), self.footer]
        named = np.frombuffer(footer, np.uint8, n, at + 8 * n).tolist()
        self.doc_ids = [d if has else None for d, has in zip(np.frombuffer(footer, "<i8", n, at).tolist(), named, strict=True)]
        self.sizes = np.frombuffer(footer, "<u8", n, at + 9 * n).astype(np.int64)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the blocks that hold them are read."""
        stop = min(stop, self.n_tokens)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        base = self.starts[first]
        view = memoryview(self._read(base, self.starts[last + 1] - base))
        blocks = [unpack_block(view[self.starts[b] - base:], min(BLOCK, self.n_tokens - b * BLOCK)) for b in range(first, last + 1)]
        return np.concatenate(blocks)[start - first * BLOCK:stop - first * BLOCK]


def _each_once(lists: pa.ListArray, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """The ids of every list's members, joined; ``encode`` gets each different member once."""
    members = lists.values.dictionary_encode()
    ids = encode(members.dictionary).take(members.indices)
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids), b"")


def batch_encoder(vocabulary: str) -> Callable[[pa.Array], pa.Array]:
    """Encode arrays of texts with the tokenizers library; ``vocabulary`` is the content of its JSON file.

    Special tokens' names in a text are ordinary text. A space before a character that isn't
    white space always begins a pre-token, so texts are cut there. Byte-level vocabularies also
    part a letter from a mark after it, and a line break from what it stands between. The library
    gets each different piece once, many in one call, and the pieces are remembered.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    splits = json.loads(vocabulary).get("pre_tokenizer") or {}
    parts_marks = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")
    ids_of = tokenizer.get_vocab()
    spaced = np.zeros(max(ids_of.values(), default=0) + 1, bool)
    spaced[[i for token, i in ids_of.items() if token.startswith(SPACE)]] = True
    known: dict[str, bytes] = {}

    def packed(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def encode_new(pieces: list[str]) -> dict[str, bytes]:
        """Pieces with a space in front go to the library side by side; the ids that begin with a space part them."""
        alone, together = [], []
        for piece in pieces:
            (alone if piece.rfind(" ") else together).append(piece)
        made = {}
        for at in range(0, len(together), PIECES_AT_ONCE):
            some = together[at:at + PIECES_AT_ONCE]
            ids = b"".join(packed(["".join(some[i:i + 100]) for i in range(0, len(some), 100)]))
            cuts = (np.flatnonzero(spaced[np.frombuffer(ids, "<u4")]) * 4).tolist()
            if len(cuts) == len(some):
                made.update(zip(some, map(ids.__getitem__, map(slice, cuts, [*cuts[1:], len(ids)])), strict=True))
            else:  # a vocabulary that doesn't keep spaces
                alone += some
        for at in range(0, len(alone), PIECES_AT_ONCE):
            some = alone[at:at + PIECES_AT_ONCE]
            made.update(zip(some, packed(some), strict=True))
        return made

    def remembered(pieces: pa.Array) -> pa.Array:
        asked = pieces.to_pylist()
        found = list(map(known.get, asked))
        made = encode_new([p for p, ids in zip(asked, found, strict=True) if ids is None])
        found = [made[p] if ids is None else ids for p, ids in zip(asked, found, strict=True)]
        if len(known) + len(made) > REMEMBERED:  # go on with the pieces in use
            known.clear()
            made = dict(zip(asked, found, strict=True))
        known.update((p, ids) for p, ids in made.items() if len(p) < 100)
        return pa.array(found, pa.binary())

    def encode(texts: pa.Array) -> pa.Array:
        cut = next(c for c in map(chr, range(0xE000, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())

        def marks(pieces: pa.Array) -> pa.Array:
            pieces = pc.replace_substring_regex(pieces, f"({LETTER})([.,;:!?])", rf"\1{cut}\2")
            pieces = pc.replace_substring_regex(pieces, f"({LETTER}|[.,;:!?])\n({LETTER})", f"\\1{cut}\n{cut}\\2")
            return _each_once(pc.split_pattern(pieces, cut), remembered)

        pieces = pc.split_pattern(pc.replace_substring_regex(texts, f" ([^{WHITE}])", rf"{cut} \1"), cut)
        return _each_once(pieces, marks if parts_marks else remembered)

    return encode


def library_encoder(vocabulary: str) -> Callable[[str], bytes]:
    """Encode single texts, as ``batch_encoder`` does."""
    encode = batch_encoder(vocabulary)
    return lambda text: encode(pa.array([text], pa.string()))[0].as_py()


def _some_at_once(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BYTES_AT_ONCE`` of text (the second column), or one longer text."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while at < len(ends):
        before = int(ends[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts, end each with ``end_id`` and write them in ascending order of id.

    Returns the list of files: one row (file, part, piece, n_documents, n_tokens), itself
    stored as a table in ``folder``. Files not listed there come from lost or repeated tasks
    and are ignored. Null texts are empty; null ids come first. ``folder`` must be in a file
    system that pyarrow can write to. Partitions and files follow the order of ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has its own task
        if shared.value not in _ENCODERS:
            _ENCODERS[shared.value] = batch_encoder(shared.value)
        encode, end = _ENCODERS[shared.value], struct.pack("<I", end_id)
        store, path = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(f"{path}/files")
        part = TaskContext.get().partitionId()
        rows = ((doc, ids + end) for batch in batches for some in _some_at_once(batch)
                for doc, ids in zip(some.column(0).to_pylist(), encode(pc.fill_null(some.column(1), "")).to_pylist(), strict=True))
        for piece in count():
            first = next(rows, None)
            if first is None:
                return
            name = f"{part:06d}-{piece:04d}-{uuid.uuid4().hex}.pfor"
            with store.open_output_stream(f"{path}/files/{name}") as out:
                writer = Writer(out)
                for doc_id, ids in chain([first], rows):
                    writer.add(doc_id, ids)
                    if writer.n_tokens >= IDS_PER_FILE:
                        break
                writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()),
                                              "piece": pa.array([piece], pa.int32()),
                                              "n_documents": [len(writer.sizes)], "n_tokens": [writer.n_tokens]})

    ordered = (docs.select(col(doc_id).cast("long").alias("doc_id"), col(text).alias("text"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = ordered.mapInArrow(write, "file string, part int, piece int, n_documents long, n_tokens long")
    files.write.parquet(f"{folder}/manifest")
    return spark.read.schema(files.schema).parquet(f"{folder}/manifest")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Every stored document from its file: doc_id, ``start`` (ids of all before it) and ``ids``.

    ``ids`` is binary, four little-endian bytes per id. ``files`` is what ``write_tokens``
    returned. Tasks open their files by name and decode about ``IDS_AT_ONCE`` ids at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pa.fs.FileSystem.from_uri(folder)
        for name, before in ((n.as_py(), b.as_py()) for batch in batches for n, b in zip(*batch.columns, strict=True)):
            with store.open_input_file(f"{path}/files/{name}") as file:
                reader = Reader(file)
                stops, at = np.cumsum(reader.sizes), 0
                while at < len(stops):
                    first = int(stops[at] - reader.sizes[at])
                    some = slice(at, max(at + 1, int(np.searchsorted(stops, first + IDS_AT_ONCE, "right"))))
                    ids = reader.ids(first, int(stops[some][-1])).astype("<u4").tobytes()
                    cuts = ((stops[some] - first) * 4).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.doc_ids[some], pa.int64()), pa.array(stops[some] - reader.sizes[some] + before),
                         pa.array([ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)], pa.binary())],
                        names=["doc_id", "start", "ids"])
                    at = some.stop

    # One row per file: a few for each gigabyte of text.
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return starts.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
