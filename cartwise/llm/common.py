"""Shared pieces: bounded Arrow blocks, word hashes over raw UTF-8, counted broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import checkpoint_dir

# Bytes of text that one vectorised step handles; longer texts form a step of their own.
BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_counted(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` (a saved table of narrow rows) for broadcast when it has at most
    ``max_rows`` rows; above that the join stays a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_blocks(batches: Iterator[pa.RecordBatch], text_col: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into slices of about ``max_bytes`` of text.

    Yields each slice with its texts' bytes end to end and the offsets of the
    texts in them (one more than there are rows); a null text is empty.
    """
    for batch in batches:
        texts = batch.column(text_col).fill_null("")
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            cls.up, cls.down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
            cls.up[0] = cls.down[0] = 1
            np.cumprod(cls.up, out=cls.up)
            np.cumprod(cls.down, out=cls.down)
        return cls.up[:n], cls.down[:n]


# Bytes of words: digits, letters (upper case folded to lower) and all bytes beyond ASCII; others are 0.
_WORD_BYTE = np.zeros(256, np.uint64)
_WORD_BYTE[0x30:0x3A] = np.arange(0x30, 0x3A)
_WORD_BYTE[0x61:0x7B] = np.arange(0x61, 0x7B)
_WORD_BYTE[0x41:0x5B] = np.arange(0x61, 0x7B)
_WORD_BYTE[0x80:] = np.arange(0x80, 0x100)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of texts laid end to end.

    Returns the hashes in text order and, for each text, the index of its first
    word (one more entry than texts).
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    value = _WORD_BYTE[data]
    inside = value > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    up, down = Powers.upto(len(data))
    sums = np.add.reduceat(value * up, starts)
    return mix(sums * down[starts]), np.searchsorted(starts, ends)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it inside functions on arrays."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], out_type: str,
            block: int = 256) -> Column:
    """Walk an array with a state: ``step(state, item)`` gives the next state and one result.

    Returns blocks, an array of (``state``, ``results``), with the state after each block.  Results are appended within
    their block only, so that the time does not grow with the square of the array.
    """
    def walk(part: Column, state: Column) -> Column:
        def one(walked: Column, item: Column) -> Column:
            after, result = step(walked["state"], item)
            return F.struct(after.alias("state"), F.array_append(walked["results"], result).alias("results"))

        return F.aggregate(part, F.struct(state.alias("state"), F.array().cast(f"array<{out_type}>").alias("results")), one)

    def all_blocks(xs: Column) -> Column:
        places = F.when(F.size(xs) > 0, F.sequence(F.lit(1), F.size(xs), F.lit(block))).otherwise(F.array().cast("array<int>"))
        first = F.array(walk(F.slice(xs, 1, block), start))
        return F.aggregate(F.slice(places, 2, F.size(xs)), first, lambda done, at: F.array_append(
            done, walk(F.slice(xs, at, block), F.element_at(done, -1)["state"])))

    return bound(items, all_blocks)
