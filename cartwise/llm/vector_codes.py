"""Product quantisation of vectors, with equal-average search for the nearest entry.

A vector is cut into parts; each part is replaced by the number of the nearest entry of
its position's codebook.  The entries of a codebook are sorted by the sum of their
components.  For two vectors of ``d`` components whose sums differ by ``g``, the squared
distance is at least ``g * g / d``, so the search starts at the part's own sum and goes
outward until that bound exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import broadcast_counted, saved

# Components are whole numbers: 256 times the original, rounded down.
SCALE = 256
# Larger components count as this, so that squared distances fit into 64 bits.
LARGEST = 65_536.0
# Labels whose totals are sent to every task.
MAX_BROADCAST_LABELS = 100_000


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for each row of ``parts``, and the squared distance.

    Both hold whole numbers.  Of equally near entries the first counts.
    """
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, sorted_entries, size = sums[order], entries[order], parts.shape[1]
    own = parts.sum(axis=1)
    start = np.searchsorted(sums, own)
    best = np.full(len(parts), np.iinfo(np.int64).max // size)
    index = np.full(len(parts), len(entries))
    # Upwards from the first entry whose sum is not smaller, downwards from the one before.
    searches = [(1, np.arange(len(parts)), start), (-1, np.arange(len(parts)), start - 1)]
    while searches:
        further = []
        for step, rows, at in searches:
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            near = (sums[at] - own[rows]) ** 2 <= size * best[rows]
            rows, at = rows[near], at[near]
            distance = ((parts[rows] - sorted_entries[at]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
            best[rows[better]], index[rows[better]] = distance[better], order[at[better]]
            if len(rows):
                further.append((step, rows, at + step))
        searches = further
    return index, best


def _whole_numbers(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors of one length as integers: rows, parts, components.  A last part that is too short ends in zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(np.clip(flat, -LARGEST, LARGEST) * SCALE).astype(np.int64).reshape(len(column), -1)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(column), parts, -1)


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has components, none of them null, infinite or not a number, and is as long as
    that of the smallest such id."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    size = F.size(vector_col)
    found = vectors.where((size > 0) & F.forall(vector_col, finite))
    return found.where(size == found.agg(F.min_by(size, F.struct(F.col(id_col).isNull(), id_col, size))).first()[0])


def train_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> np.ndarray:
    """Codebooks (parts, at most 256 ``entries``, components) from all ``vectors``, which must be usable and of one length.

    They start as the parts of the vectors with the smallest ids.  Each round assigns every part to its
    nearest entry and moves the entry to the mean of its parts, rounded down; an entry without parts
    stays.  Tasks add up their own parts, so only sums are shuffled.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = _whole_numbers(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts).transpose(1, 0, 2).copy()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            x = _whole_numbers(batch.column(0), parts)
            for p, book in enumerate(books):
                index, _ = nearest_entries(x[:, p], book)
                count[p] += np.bincount(index, minlength=len(book))
                for k in range(books.shape[2]):
                    total[p, :, k] += np.bincount(index, x[:, p, k], len(book)).astype(np.int64)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "total"])

    for _ in range(rounds):
        sums = [F.sum(F.get("total", F.lit(k))) for k in range(books.shape[2])]
        found = (vectors.select(vector_col).mapInArrow(add_up, "part long, entry long, n long, total array<long>")
                 .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*sums).alias("total")).collect())
        books = books.copy()
        for r in found:
            books[r.part, r.entry] = np.array(r.total) // r.n
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``code`` (two hex digits for each part's entry) and ``error`` (squared distance to the coded vector,
    in units of 1/256) of every row of ``vectors``, and ``label_error``, the errors of its label added up.

    Null labels count as one label; repeated rows are coded once each.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole_numbers(batch.column(2), len(books))
            index, error = map(np.stack, zip(*(nearest_entries(x[:, p], book) for p, book in enumerate(books))))
            digits = index.T.astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            codes = [digits[i:i + width] for i in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()),
                                              pa.array(error.sum(axis=0))], names=["id", "label", "code", "error"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    types = dict(rows.dtypes)
    coded = saved(rows.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error long"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(broadcast_counted(totals, MAX_BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error", "label_error"))
