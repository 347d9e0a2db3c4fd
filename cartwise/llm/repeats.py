"""Removal of passages that repeat across documents, found in suffix order.

A passage counts as repeated where a string of ``length`` bytes also starts in a
document with a smaller id.  Every such string is filed under its minimiser, the
smallest hash among its k-grams; equal strings have equal minimisers and so meet in
one group.  Neighbouring strings with one minimiser travel as one stretch of text.

A group ranks its strings by suffix order cut at ``length`` bytes; equal strings have one
rank.  Those that do not start in the smallest document of their rank are later copies;
the first copy stays.

A minimiser with more text than one group should hold, as of a licence line in every third
document, has no group.  Its equal stretches are first reduced to one with their smallest
document, and the strings of what is left are compared as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import Powers, broadcast_counted, mix, saved, text_blocks

LENGTH = 50
GRAM = 16
# Text that one group holds, about; stretches overlap and take about four times the corpus.
GROUP_BYTES = 2 << 20
MAX_BROADCAST_DOCUMENTS = 1_000_000
MAX_BROADCAST_STRINGS = 100_000
# One document in so many is read to find frequent minimisers.
SAMPLED = 32


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of the ``gram`` bytes from every position that has as many."""
    up, down = Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, ends: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """First position, number of strings and minimiser of every stretch, within texts laid end to end."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    lowest = sliding_minimum(gram_hashes(data, gram), length - gram + 1)
    # The last length - 1 positions of each text start no string.
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, np.maximum(ends[:-1], ends[1:] - length + 1), 1)
    np.add.at(change, ends[1:], -1)
    valid = np.cumsum(change)[:len(lowest)] == 0
    begins = valid.copy()
    begins[1:] &= (lowest[1:] != lowest[:-1]) | ~valid[:-1]
    heads = ends[:-1][ends[:-1] < len(valid)]
    begins[heads] = valid[heads]
    first = np.flatnonzero(begins)
    count = np.add.reduceat(valid.astype(np.int64), first) if len(first) else first
    return first, count, lowest[first]


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions first[i], ..., first[i] + size[i] - 1, one range after the other."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorting order of ``keys``, the rank of each sorted key and where each rank begins."""
    order = np.argsort(keys)
    values = keys[order]
    begins = np.append(True, values[1:] != values[:-1])
    return order, np.cumsum(begins) - 1, np.flatnonzero(begins)


def _ranks(keys: np.ndarray) -> np.ndarray:
    order, group, _ = _equal_runs(keys)
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = group
    return ranks


def suffix_keys(data: np.ndarray, length: int) -> np.ndarray:
    """A number for every position, in the lexicographic order of the ``length`` (8 to 2**31) bytes from there.

    Ranks of 8 bytes are doubled until two overlapping ones span the length; zeros follow the end.
    """
    padded = np.append(data, np.zeros(length + 8, np.uint8)).astype(np.uint64)
    key = np.zeros(len(data) + length, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(key)]
    ranks, reach = _ranks(key), 8
    while reach < length:
        step = min(reach, length - reach)
        ranks = _ranks((ranks << np.uint64(32)) | np.append(ranks[step:], np.zeros(step, np.uint64)))
        reach += step
    return ranks[:len(data)]


def later_copies(data: np.ndarray, size: np.ndarray, document: np.ndarray, length: int, gram: int = GRAM) -> np.ndarray:
    """For stretches laid end to end, which of their strings also start in a smaller document."""
    first = np.cumsum(size) - size
    count = size - length + 1
    # Only stretches whose minimiser occurs in several documents can hold copies.
    bounds = np.column_stack([first, first + size - gram + 1]).ravel()
    lowest = np.minimum.reduceat(np.append(gram_hashes(data, gram), np.full(gram, ~np.uint64(0))), bounds)[::2]
    order, group, heads = _equal_runs(lowest)
    mixed = np.minimum.reduceat(document[order], heads) != np.maximum.reduceat(document[order], heads)
    shared = np.zeros(len(size), bool)
    shared[order] = mixed[group]

    out = np.zeros(int(count.sum()), bool)
    if not shared.any():
        return out
    text = data[spread(first[shared], size[shared])]
    own = size[shared]
    at = spread(np.cumsum(own) - own, count[shared])
    owner = np.repeat(document[shared], count[shared])
    keys = suffix_keys(text, length)[at]
    order, group, heads = _equal_runs(keys)
    owner = owner[order]
    found = np.empty(len(order), bool)
    found[order] = np.minimum.reduceat(owner, heads)[group] < owner
    out[np.repeat(shared, count)] = found
    return out


def frequent_minimisers(texts: DataFrame, length: int, group_bytes: int, sampled: int = SAMPLED) -> np.ndarray:
    """Sorted minimisers whose stretches hold more than about ``group_bytes``, judged by one document in ``sampled``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in text_blocks(batches, "text"):
            _, count, lowest = stretches(data, ends, length)
            yield pa.RecordBatch.from_arrays([pa.array(lowest.view(np.int64)), pa.array(count + length - 1)],
                                             names=["minimiser", "size"])

    found = (texts.where(F.pmod(F.xxhash64("id"), F.lit(sampled)) == 0).mapInArrow(weigh, "minimiser long, size long")
             .groupBy("minimiser").agg(F.sum("size").alias("size")).where(F.col("size") * sampled > group_bytes))
    return np.sort(np.array([r.minimiser for r in found.select("minimiser").collect()], np.int64).view(np.uint64))


def frequent_spans(texts: DataFrame, frequent: np.ndarray, length: int) -> DataFrame:
    """The spans of ``repeated_spans`` that lie in stretches of the ``frequent`` minimisers."""
    chosen = texts.sparkSession.sparkContext.broadcast(frequent)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches, "text"):
            first, count, lowest = stretches(data, ends, length)
            some = np.isin(lowest, chosen.value)
            first, size = first[some], count[some] + length - 1
            text = np.searchsorted(ends, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(block.column(0))[text]), pa.array(first - ends[text]),
                 pa.array([data[i:i + n].tobytes() for i, n in zip(first, size)], pa.binary())], names=["id", "start", "body"])

    held = saved(texts.mapInArrow(pick, "id long, start long, body binary").withColumn("digest", F.sha2("body", 256)))
    distinct = saved(held.groupBy("digest", "body").agg(F.min("id").alias("first"), F.max("id").alias("last")))
    copied = saved(distinct.where("first < last").select("digest", "first"))
    whole = (held.join(broadcast_counted(copied, MAX_BROADCAST_STRINGS), "digest").where("id > first")
             .select("id", "start", (F.col("start") + F.octet_length("body")).alias("end")))

    # In its first document, a stretch may still have strings of other stretches in smaller documents.
    strings = (distinct.select("digest", "first", "body", F.explode(F.sequence(F.lit(1), F.octet_length("body") - length + 1)).alias("at"))
               .select("digest", "first", "at", F.substring("body", F.col("at"), F.lit(length)).alias("string")))
    owners = saved(strings.groupBy("string").agg(F.min("first").alias("owner"), F.max("first").alias("last"))
                   .where("owner < last").drop("last"))
    later = (strings.join(broadcast_counted(owners, MAX_BROADCAST_STRINGS), "string").where("first > owner")
             .select("digest", F.col("first").alias("id"), "at"))
    parts = (held.select("id", "start", "digest").join(later, ["digest", "id"])
             .select("id", (F.col("start") + F.col("at") - 1).alias("start"), (F.col("start") + F.col("at") - 1 + length).alias("end")))
    return whole.union(parts)


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """From ``id`` (long) and ``text`` to ``id``, ``start`` and ``end`` of bytes covered by later
    copies; spans of one document may overlap."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(256, 4 * total // group_bytes)
    frequent = frequent_minimisers(texts, length, group_bytes)
    apart = texts.sparkSession.sparkContext.broadcast(frequent)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for block, data, ends in text_blocks(batches, "text"):
            first, count, lowest = stretches(data, ends, length)
            if len(apart.value):
                grouped = ~np.isin(lowest, apart.value)
                first, count, lowest = first[grouped], count[grouped], lowest[grouped]
            if not len(first):
                continue
            group = (lowest % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            first, size, group = first[order], count[order] + length - 1, group[order]
            text = np.searchsorted(ends, first, "right") - 1
            document = np.array(block.column(0))[text]
            offset = first - ends[text]
            body, ends_at = data[spread(first, size)], np.append(0, np.cumsum(size))
            cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
            rows = [packer.compress(b"".join((
                np.int64(j - i).tobytes(), document[i:j].astype("<i8").tobytes(), offset[i:j].astype("<u4").tobytes(),
                size[i:j].astype("<u4").tobytes(), body[ends_at[i]:ends_at[j]].tobytes())))
                for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(group[cuts[:-1]]), pa.array(rows, pa.binary())],
                                             names=["group", "stretches"])

    def match(table: pa.Table) -> pa.Table:
        unpacker, parts = zstandard.ZstdDecompressor(), []
        for row in table.column("stretches"):
            raw = unpacker.decompress(row.as_py())
            n = int(np.frombuffer(raw, "<i8", 1)[0])
            parts.append((np.frombuffer(raw, "<i8", n, 8), *np.frombuffer(raw, "<u4", 2 * n, 8 + 8 * n).reshape(2, n).astype(np.int64),
                          np.frombuffer(raw, np.uint8, -1, 8 + 16 * n)))
        document, offset, size, body = (np.concatenate(x) for x in zip(*parts))
        later = later_copies(body, size, document, length)
        count = size - length + 1
        # Neighbouring copies of one stretch are one span.
        begins = later.copy()
        begins[1:] &= ~later[:-1]
        heads = np.cumsum(count) - count
        begins[heads] = later[heads]
        first = np.flatnonzero(begins)
        runs = np.add.reduceat(later.astype(np.int64), first) if len(first) else first
        stretch = np.searchsorted(heads, first, "right") - 1
        start = offset[stretch] + first - heads[stretch]
        return pa.table({"id": document[stretch], "start": start, "end": start + runs + length - 1})

    spans = (texts.mapInArrow(file, "group int, stretches binary")
             .groupBy("group").applyInArrow(match, "id long, start long, end long"))
    return spans.union(frequent_spans(texts, frequent, length)) if len(frequent) else spans


def merge_spans(spans: DataFrame) -> DataFrame:
    """From overlapping or touching (``id``, ``start``, ``end``) to one row per id with its
    maximal ``spans``, sorted."""
    by_start = Window.partitionBy("id").orderBy("start")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))


def exact_copies(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``digest`` and bytes (``end``) of texts of at least ``length`` bytes that a smaller id has as well."""
    digests = saved(texts.select("id", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("end"))
                    .where(F.col("end") >= length))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(firsts, "digest").where("id > first").select("id", "digest", "end").distinct()


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes`` of the UTF-8 text, the sorted ``spans`` (start, end) removed from
    it and the ``kept`` bytes.

    Bytes are removed where a string of ``length`` bytes also starts in a document with a
    smaller id, judged on the input.  Null texts are empty.  Rows with a null id are
    neither searched nor cut.  Rows that repeat an id are one document: they do not
    remove each other, and each loses the spans found in any of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    searched = texts.where("id is not null")
    # Whole copies go at once; whatever they share with other texts, their first copy shares too.
    copies = saved(exact_copies(searched, length))
    others = (searched.withColumn("digest", F.sha2("text", 256))
              .join(broadcast_counted(copies, MAX_BROADCAST_DOCUMENTS), ["id", "digest"], "left_anti").select("id", "text"))
    found = repeated_spans(others, length).union(copies.select("id", F.lit(0).cast("long"), "end"))
    spans = saved(merge_spans(found).withColumnRenamed("id", "span_id"))
    data = F.col("text").cast("binary")
    edges = F.concat(F.array(F.lit(0).cast("long")), F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"]))),
                     F.array(F.octet_length("text").cast("long")))
    pieces = F.transform(F.sequence(F.lit(0), F.size("spans")), lambda i: F.substring(
        data, (F.get(edges, 2 * i) + 1).cast("int"), (F.get(edges, 2 * i + 1) - F.get(edges, 2 * i)).cast("int")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (texts.join(broadcast_counted(spans, MAX_BROADCAST_DOCUMENTS), F.col("id") == F.col("span_id"), "left")
            .select(F.col("id").cast(dict(docs.dtypes)[id_col]).alias(id_col),
                    F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce("spans", none).alias("spans"),
                    F.when(F.col("spans").isNull(), data).otherwise(
                        F.aggregate(pieces, F.lit(b""), lambda a, b: F.concat(a, b))).alias("kept")))
