"""Cost-balanced packing of tokenised documents into training sequences.

Each task tokenises its documents, gathers them into blocks of a few hundred
sequences and fills the block's sequences there: documents in descending order of
their attention cost go to the sequence with the lowest cost so far that has room.
A document that fits nowhere is cut.  No tokens are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartwise.llm.common import text_blocks

# Tokens packed together: 256 sequences of 4,096.
BLOCK_TOKENS = 1 << 20
# Relative cost of one token's attention to one other token, for a model width of 1,024.
QUADRATIC = 1 / 6144

# Spaces for str.split that the tokenizer treats as symbols.
_CONTROL_SPACES = "\x1c\x1d\x1e\x1f"


class CachedTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembered by space-separated chunk.

    Holds for tokenizers that never join text across white space.
    """

    MAX_CHUNKS = 500_000
    _loaded: dict[int, CachedTokenizer] = {}

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.chunks: dict[str, bytes] = {}

    @classmethod
    def load(cls, definition: str) -> CachedTokenizer:
        """One instance for each definition and process."""
        key = zlib.crc32(definition.encode())
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [[t] if any(c in t for c in _CONTROL_SPACES) else t.split() for t in texts]
        new = list(set().union(*split).difference(self.chunks))
        if len(self.chunks) + len(new) > self.MAX_CHUNKS:
            self.chunks = {}
            new = list(set().union(*split))
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            cuts = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part) + 1)) * 4
            self.chunks.update((w, ids[i:j]) for w, i, j in zip(part, cuts[:-1], cuts[1:]))
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]


def balance(lengths: np.ndarray, capacity: int, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) filling the fewest sequences that hold all tokens."""
    pieces = []
    whole = lengths // capacity
    full = int(whole.sum())
    for sequence, document in enumerate(np.repeat(np.arange(len(lengths)), whole)):
        start = (sequence - int(whole[:document].sum())) * capacity if whole[document] > 1 else 0
        pieces.append((int(document), start, capacity, sequence, 0))
    rest = lengths - whole * capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for document in np.argsort(-rest, kind="stable"):
        start, left = int(whole[document]) * capacity, int(rest[document])
        while left:
            fits = room >= left
            sequence = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            length = min(left, int(room[sequence]))
            pieces.append((int(document), start, length, full + sequence, capacity - int(room[sequence])))
            cost[sequence] += length + quadratic * length * length
            room[sequence] -= length
            start, left = start + length, left - length
    return pieces


def pack_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every whole text, add ``end_id`` and pack the ids into sequences.

    One row per piece: the id, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Only the last sequence of a
    block is short, so padding is below one sequence in ``BLOCK_TOKENS``, and one
    for each input partition.  A null text is empty and yields only ``end_id``;
    repeated rows are packed once each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def fill(documents: list, ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(x) // 4 for x in ids])
        document, start, length, sequence, offset = map(np.array, zip(*balance(lengths, capacity)))
        cut = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, length)]
        columns = [pa.chunked_array(documents).combine_chunks().take(pa.array(document)), pa.array(start),
                   pa.array(length), pa.array(cut, pa.binary()), pa.array(lengths[document]),
                   pa.array(sequence + first), pa.array(offset)]
        return pa.RecordBatch.from_arrays(columns, names=names), first + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedTokenizer.load(definition.value)
        documents, ids, tokens, sequence = [], [], 0, TaskContext.get().partitionId() << 33
        for block, _, _ in text_blocks(batches, text_col):
            documents.append(block.column(0))
            ids += [x + end for x in encoder.encode([t or "" for t in block.column(text_col).to_pylist()])]
            tokens += sum(map(len, ids[-len(block):])) // 4
            if tokens >= BLOCK_TOKENS:
                out, sequence = fill(documents, ids, sequence)
                yield out
                documents, ids, tokens = [], [], 0
        if ids:
            yield fill(documents, ids, sequence)[0]

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(pack, f"`{id_col}` {dict(rows.dtypes)[id_col]}, start long, length long, ids binary, "
                                 "doc_tokens long, sequence_id long, offset long")
