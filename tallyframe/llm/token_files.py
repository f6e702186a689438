"""Documents as token ids in bit-packed binary files.

Each id takes as many bits as the largest id of the vocabulary needs. All
integers are little-endian unless noted. A file is a row of blocks and a footer:

* block: ``TOKB``, bits per id (uint32), documents (uint32), packed bytes
  (uint64); then per document its id (int64, the smallest value for NULL), its
  token count (uint64) and the byte where its ids start in the packed part
  (uint64); then the packed part. Ids are packed with the lowest bit first, and
  each document starts on a byte of its own, so that numpy unpacks one document
  or a whole block at once.
* footer: the byte where each block starts (uint64), the number of blocks
  (uint64), the number of ids in the file (uint64, big-endian), ``TOKF``.

A zero byte follows every block and the footer. Files come from Spark's text
writer, which writes the bytes of a row as they are: it works on any storage that
Spark can write, and commits a file only once its task has succeeded.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import slices
from .pieces import TEXT_BYTES, PieceTable, plain_words

_BLOCK = struct.Struct("<4sIIQ")
_NO_ID = -(1 << 63)
#: Token ids that a block holds before the next one starts.
BLOCK_IDS = 1 << 20
#: Pieces of text, and plain words in them, that a worker remembers.
_PIECES = 2_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first, padded to a whole byte."""
    wide = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8), bitorder="little")
    return np.packbits(wide.reshape(-1, 32)[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` wrote."""
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(wide.ravel(), bitorder="little").view("<u4")


class Library:
    """The tokenizers library with one vocabulary, given many words at a time.

    The vocabulary marks the last token of each word, which tells the ids of plain
    words apart that were encoded together.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(os.path.expandvars(path))
        self.library.no_truncation()
        self.library.no_padding()
        suffix = self.library.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the vocabulary must mark the ends of words")
        vocab = self.library.get_vocab(True)
        self.last = np.zeros(max(vocab.values()) + 1, bool)
        self.last[[number for token, number in vocab.items() if token.endswith(suffix)]] = True
        self.bits = max(len(self.last) - 1, 1).bit_length()
        self.words = PieceTable(self.spell, _PIECES)
        self.pieces = PieceTable(self.learn, _PIECES)

    def spell(self, words: list[str]) -> list[bytes]:
        """The ids of each plain word as little-endian 32-bit integers."""
        ids = np.array(self.library.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b, _ in zip([0, *ends[:-1]], ends, words, strict=True)]

    def learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        plain = list(map(plain_words, pieces))
        ids, bounds = self.words.encode([" ".join(found).encode() for found in plain if found])
        raw, bounds = ids.tobytes(), (4 * bounds).tolist()
        known = iter([raw[a:b] for a, b in zip(bounds, bounds[1:])])
        rest = [p for p, found in zip(pieces, plain) if not found]
        encoded = self.library.encode_batch_fast(rest, add_special_tokens=False)
        others = iter([np.array(e.ids, "<u4").tobytes() for e in encoded])
        return [next(known if found else others) for found in plain]


@functools.lru_cache(maxsize=2)
def library(path: str) -> Library:
    return Library(path)


def _block(docs: list[tuple[int, bytes, int]], bits: int) -> bytes:
    """A block of (document id, packed ids, token count)."""
    sizes = np.array([len(p) for _, p, _ in docs], np.uint64)
    starts = np.cumsum(sizes) - sizes
    head = _BLOCK.pack(b"TOKB", bits, len(docs), int(sizes.sum()))
    table = np.array([d for d, _, _ in docs], "<i8"), np.array([n for *_, n in docs], "<u8"), starts.astype("<u8")
    return head + b"".join(t.tobytes() for t in table) + b"".join(p for _, p, _ in docs)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text",
    block_ids: int = BLOCK_IDS, file_blocks: int = 128,
) -> None:
    """Encode ``text`` and write it to ``folder`` in ascending order of ``id``.

    ``tokenizer`` is the path of a vocabulary file that every worker can read
    (environment variables in it are filled in there) and that separates words
    at white space. ``end_id`` is appended to each document. A NULL or empty
    text is a document of only that id; a NULL ``id`` comes first; repeated
    rows are repeated documents. An empty table gives files without documents.
    Documents are dealt to files by range of ``id``, sorted within the task and
    encoded as they are written, so the texts are shuffled once. A block ends once it
    has ``block_ids`` ids and a file after ``file_blocks`` blocks, which keeps files small
    enough to be read as one value.
    """

    def run(batches):
        table = library(tokenizer)
        bits = max(table.bits, end_id.bit_length())
        end = np.array([end_id], "<u4")
        held, count, total, at, starts, files = [], 0, 0, 0, [], 0

        def close():
            nonlocal held, count, at
            block = _block(held, bits)
            starts.append(at)
            held, count, at = [], 0, at + len(block) + 1
            return pa.RecordBatch.from_pydict({"raw": pa.array([block], pa.binary())})

        def finish():
            nonlocal total, at, starts, files
            tail = np.array([*starts, len(starts)], "<u8").tobytes() + struct.pack(">Q", total) + b"TOKF"
            total, at, starts, files = 0, 0, [], files + 1
            return pa.RecordBatch.from_pydict({"raw": pa.array([tail], pa.binary())})

        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                every, bounds = table.pieces.encode(part["text"].cast(pa.binary()).fill_null(b"").to_pylist())
                for number, a, b in zip(part["id"].fill_null(_NO_ID).to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    ids = np.concatenate([every[a:b], end])
                    held.append((number, pack(ids, bits), len(ids)))
                    count, total = count + len(ids), total + len(ids)
                    if count >= block_ids:
                        yield close()
                        if len(starts) == file_blocks:
                            yield finish()
        if held:
            yield close()
        if starts or not files:
            yield finish()

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    raw = ordered.mapInArrow(run, "raw binary").select(F.col("raw").cast("string"))
    # a row is a block or the end of a file, so this cuts files where they end
    raw.write.option("lineSep", "\0").option("maxRecordsPerFile", file_blocks + 1).text(folder)


def blocks(content: bytes | pa.Buffer) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, memoryview, int]]:
    """Per block of a file: document ids, token counts, byte offsets, packed ids, bits."""
    view = memoryview(content)
    count = int.from_bytes(view[-21:-13], "little")
    starts = np.frombuffer(view, "<u8", count, len(content) - 21 - 8 * count)
    for start in starts.tolist():
        _, bits, docs, size = _BLOCK.unpack_from(view, start)
        at = start + _BLOCK.size
        table = [np.frombuffer(view, kind, docs, at + 8 * docs * i) for i, kind in enumerate(("<i8", "<u8", "<u8"))]
        at += 24 * docs
        yield *table, view[at : at + size], bits


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files, in any row order.

    Columns: ``doc_id``; ``start``, the number of ids of all documents before
    it; ``n_tokens``; ``token_ids``, binary with four little-endian bytes per id.
    """

    def run(batches):
        # a worker that wrote files before remembers much that reading doesn't need
        library.cache_clear()
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for before, content in zip(batch["before"].to_pylist(), batch["content"]):
                for numbers, counts, offsets, packed, bits in blocks(content.as_buffer()):
                    starts = before + np.cumsum(counts).astype(np.int64) - counts.astype(np.int64)
                    before += int(counts.sum())
                    ids = [unpack(packed[o:], n, bits).tobytes() for o, n in zip(offsets.tolist(), counts.tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(numbers, mask=numbers == _NO_ID),
                        "start": pa.array(starts),
                        "n_tokens": pa.array(counts.astype(np.int64)),
                        "token_ids": pa.array(ids, pa.binary()),
                    })

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    place = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", i).cast("long") for i in (1, 2)]
    totals = files.select("path", *place, F.conv(F.hex(F.expr("substring(content, -13, 8)")), 16, 10).cast("long").alias("ids"))
    totals = totals.toDF("path", "task", "piece", "ids")
    earlier = Window.orderBy("task", "piece").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = totals.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    # one row per file; without the broadcast the contents of all files would be shuffled
    return files.join(F.broadcast(before), "path").select("before", "content").mapInArrow(
        run, "doc_id long, start long, n_tokens long, token_ids binary"
    )
