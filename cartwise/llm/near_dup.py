"""Near-duplicate classes with BagMinHash signatures of word-shingle multisets.

Signature.  A shingle of weight w owns the unit cells 1..w of a line.  Each cell
carries a Poisson process of rate 1 in time; cells are drawn together in ranges
that double in length, (0,1], (1,2], (2,4], ..., and a point counts only if its
cell is within the weight.  Every point falls on one register, which keeps its
earliest time.  Two multisets agree on a register with probability equal to their
weighted Jaccard similarity, whatever the weights are.

Classes.  Registers are hashed in bands.  Texts that share a band and whose signatures do not
rule it out are joined to families; all texts of a family are then compared with each other,
exactly, on the whole multisets.  Tasks return the classes they find, not the pairs.  A family
too large for one task is split: its blocks first find the class that most texts belong to, and
only the texts outside it are compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import broadcast_counted, mix, saved, text_blocks, word_hashes
from cartwise.llm.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 25
BAND_REGISTERS = 5
# Rows of ids that may be broadcast to filter the texts to compare.
MAX_BROADCAST_IDS = 1_000_000
# Texts and characters that one task compares with each other, about.
BLOCK_TEXTS = 1_000
BLOCK_CHARS = 8 << 20
# Texts of a large family that all its blocks see, so that their classes meet.
PIVOTS = 16
# Share of equal registers from which two texts may be similar: for a similarity of 0.8 fewer are equal
# once in a hundred million times.
LIKELY = 0.6

# Ticks in one unit of a process's time, and the time of a register without points.
TICKS = 2.0 ** 40
NEVER = np.iinfo(np.int64).max

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Multipliers that make a shingle's hash depend on word order.
_PLACES = mix(np.arange(1, 64, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words; a shorter text with words is one run."""
    counts = np.diff(firsts)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + firsts[:-1][text]
    end = firsts[1:][text]
    value = np.zeros(len(text), np.uint64)
    for k in range(size):
        place = np.minimum(at + k, len(words) - 1)
        value += np.where(at + k < end, words[place] * _PLACES[k], np.uint64(0)) if len(text) else value
    return text, mix(value)


def weighted(text: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, item) with their number of occurrences; items keep 44 bits of hash."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(44)) | (item >> np.uint64(20)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    weight = np.diff(np.append(first, len(keys)))
    return (keys[first] >> np.uint64(44)).astype(np.int64), keys[first] << np.uint64(20), weight


def bag_minhash(text: np.ndarray, item: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signatures (texts x registers) of weighted multisets; a text without items keeps ``NEVER``.

    Times are whole numbers of ``TICKS``, so that their sums do not depend on how many points are drawn at once.
    """
    times = np.full(texts * registers, NEVER)
    parts, low = [], 0
    while (member := weight > low).any():
        width = max(low, 1)
        parts.append((text[member], mix(item[member] + np.uint64(low)), weight[member] - low,
                      np.full(int(member.sum()), width, np.int64)))
        low += width
    if not parts:
        return times.reshape(texts, registers)
    text, seed, weight, width = (np.concatenate(x) for x in zip(*parts))
    now, drawn = np.zeros(len(text), np.int64), 0
    while len(text):
        # A few points at once when few processes are left.
        points = max(1, min(64, 16_384 // len(text)))
        draw = mix(seed[:, None] + _STEP * np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64))
        wait = -np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) / width[:, None]
        wait = (wait * TICKS).astype(np.int64)
        at = now[:, None] + np.cumsum(wait, axis=1)
        place = mix(draw ^ _STEP)
        register = (place % np.uint64(registers)).astype(np.int64) + text[:, None] * registers
        cell = ((place >> np.uint64(32)) * width[:, None].astype(np.uint64)) >> np.uint64(32)
        inside = cell.astype(np.int64) < weight[:, None]
        np.minimum.at(times, register[inside], at[inside])
        now, drawn = at[:, -1], drawn + points
        going = now < times.reshape(texts, registers).max(axis=1)[text]
        text, seed, weight, width, now = text[going], seed[going], weight[going], width[going], now[going]
    return times.reshape(texts, registers)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    bits = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_REGISTERS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(bits), 1))
    for k in range(BAND_REGISTERS):
        keys = mix(keys * _STEP + bits[:, :, k])
    return keys.view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def band_keys(docs: DataFrame, size: int, text_col: str = "text") -> DataFrame:
    """Replace the text by ``bands``, the band hashes of its signature (empty without words), and
    ``registers``, one byte of each register."""
    rest = [f for f in docs.schema if f.name != text_col]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches, text_col):
            text, item, weight = weighted(*shingles(*word_hashes(data, ends), size))
            signatures = bag_minhash(text, item, weight, len(block), BANDS * BAND_REGISTERS)
            some = signatures[:, 0] < NEVER
            keys = _lists(_band_keys(signatures[some]).ravel(), some * BANDS)
            registers = [r.tobytes() for r in mix(signatures.view(np.uint64)).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*(block.column(f.name) for f in rest), keys, pa.array(registers, pa.binary())],
                                             names=[*(f.name for f in rest), "bands", "registers"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest) + ", bands array<bigint>, registers binary"
    return docs.mapInArrow(sign, schema)


def _first_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    first = np.arange(len(links))
    while True:
        lower = np.minimum(first, np.where(links, first, len(links)).min(axis=1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _runs(values: np.ndarray) -> Iterator[slice]:
    """The stretches of equal values, two at least, of a sorted array."""
    ends = np.flatnonzero(np.append(values[1:] != values[:-1], True)) + 1 if len(values) else np.empty(0, np.int64)
    for first, last in zip(np.append(0, ends[:-1]), ends):
        if last - first > 1:
            yield slice(first, last)


def _as_links(ids: list[np.ndarray], firsts: list[np.ndarray]) -> pa.Table:
    none = [np.empty(0, np.int64)]
    return pa.table({"a": np.concatenate(none + firsts), "b": np.concatenate(none + ids)})


def _likely_links(table: pa.Table) -> pa.Table:
    """Links a - b that connect the texts of each band whose registers are alike; columns band, id, registers."""
    table = table.sort_by([("band", "ascending"), ("id", "ascending")])
    id, band = table["id"].to_numpy(), table["band"].to_numpy()
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(len(id), -1)
    ids, firsts = [], []
    for run in _runs(band):
        own = registers[run]
        alike = np.array([(own == r).mean(axis=1) for r in own]) >= LIKELY
        ids.append(id[run])
        firsts.append(id[run][_first_linked(alike)])
    return _as_links(ids, firsts)


def _overlaps(text: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """Number of values that each two of ``texts`` share, given distinct (text, value)."""
    order = np.argsort(value, kind="stable")
    text, value = text[order], value[order]
    new = np.append(True, value[1:] != value[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    text, column = text[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((texts, texts), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, last = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((texts, 4096), np.float32)
        part[text[first:last], column[first:last] - low] = 1
        total += part @ part.T
    return total


def _similar_links(table: pa.Table, threshold: float, size: int) -> pa.Table:
    """Links a - b that connect the texts of each family with a similarity of ``threshold``; columns family, id, text.

    A shingle's n-th occurrence in one text equals the n-th in another, so overlaps of sets are overlaps of multisets.
    """
    table = table.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
    id, family, ids, firsts = table["id"].to_numpy(), table["family"].to_numpy(), [], []
    for run in _runs(family):
        texts, values, before = [], [], 0
        for block, data, ends in text_blocks(table.slice(run.start, run.stop - run.start).to_batches(), "text"):
            text, item, weight = weighted(*shingles(*word_hashes(data, ends), size))
            nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            texts.append(np.repeat(text, weight) + before)
            values.append(mix(np.repeat(item, weight) + nth.astype(np.uint64)))
            before += len(block)
        text = np.concatenate(texts)
        both, length = _overlaps(text, np.concatenate(values), before), np.bincount(text, minlength=before)
        ids.append(id[run])
        firsts.append(id[run][_first_linked(both >= threshold * (length[:, None] + length[None] - both))])
    return _as_links(ids, firsts)


def _families(texts: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the texts that may be similar to others, given ``bands`` and ``registers``."""
    member = texts.select("id", F.explode("bands").alias("band"))
    shared = saved(member.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("low")).where("n > 1"))
    crowded = shared.where(F.col("n") > BLOCK_TEXTS)
    # The texts of a very common band are one family, whatever their registers.
    linked = (member.join(broadcast_counted(crowded.select("band", "low"), MAX_BROADCAST_IDS), "band")
              .select(F.col("low").alias("a"), F.col("id").alias("b")))
    some = saved(member.join(shared.where(F.col("n") <= BLOCK_TEXTS).select("band"), "band"))
    groups = some.count() // (8 * BLOCK_TEXTS) + 1
    likely = (some.join(texts.select("id", "registers"), "id")
              .groupBy(F.pmod(F.xxhash64("band"), F.lit(groups)).alias("task"))
              .applyInArrow(lambda table: _likely_links(table), "a long, b long"))
    return connected_components(linked.union(likely))


def _linked_classes(docs: DataFrame, texts: DataFrame, threshold: float, size: int) -> DataFrame:
    """``id`` and ``component`` of the texts linked to others."""
    families = saved(_families(texts).withColumnRenamed("component", "family"))
    rows = (docs.join(broadcast_counted(families, MAX_BROADCAST_IDS), "id").dropDuplicates(["id"])
            .select("family", "id", "text"))
    rows = saved(rows)
    sizes = saved(rows.groupBy("family").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).where("n > 1")
                  .withColumn("blocks", F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("chars") / BLOCK_CHARS))))

    def compare(parts: DataFrame, *task: str) -> DataFrame:
        return (parts.select(*{*task, "family", "id", "text"}).groupBy(*task)
                .applyInArrow(lambda table: _similar_links(table, threshold, size), "a long, b long").where("a <> b"))

    groups = (sizes.where("blocks = 1").agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS + 1
    small = rows.join(sizes.where("blocks = 1").select("family"), "family")
    found = saved(compare(small.withColumn("task", F.pmod(F.xxhash64("family"), F.lit(groups))), "task"))
    stars = found.select(F.col("b").alias("id"), F.col("a").alias("component"))
    classes = stars.union(found.select("a", "a").distinct())
    large = sizes.where("blocks > 1").select("family", "blocks")
    if large.isEmpty():
        return classes
    return classes.union(_large_families(rows, large, compare))


def _large_families(rows: DataFrame, large: DataFrame, compare: Callable[..., DataFrame]) -> DataFrame:
    """Classes of the families that have several ``blocks``."""
    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    rows = saved(rows.join(broadcast_counted(large, MAX_BROADCAST_IDS), "family")
                 .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    place = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("id", F.lit(1))))
    pivots = (rows.select("family", "id", place.alias("place")).where(F.col("place") <= PIVOTS).select("id"))
    shown = rows.join(F.broadcast(pivots), "id").withColumn("block", every("blocks"))
    links = saved(compare(rows.unionByName(shown).dropDuplicates(["block", "id"]), "family", "block"))

    # All texts outside a family's largest class are compared with all others of the family.
    classes = saved(rows.select("family", "id").join(connected_components(links), "id", "left")
                    .select("family", "id", F.coalesce("component", "id").alias("class")))
    largest = (classes.groupBy("family", "class").agg(F.count("*").alias("n"))
               .groupBy("family").agg(F.max_by("class", F.struct("n", "class")).alias("class")))
    outside = saved(classes.join(largest, ["family", "class"], "left_anti").select("family", "id"))
    parts = outside.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("parts"))
    rows = rows.join(broadcast_counted(parts, MAX_BROADCAST_IDS), "family")
    moved = rows.join(outside.select("id"), "id").select(
        "family", "id", "text", every("blocks").alias("block"), F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")).alias("part"))
    met = rows.select("family", "id", "text", "block", every("parts").alias("part"))
    more = compare(moved.union(met).dropDuplicates(["block", "part", "id"]), "family", "block", "part")
    return connected_components(links.union(more))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE_WORDS,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every row: ``class_id`` is the smallest id of its class.

    Equal texts are one class.  Different texts are linked if the weighted Jaccard
    similarity of their shingles (lower-cased words, punctuation ignored) is at
    least ``threshold``.  Texts without words are linked to equal texts only.  A
    null text or null id is in no class with others: its ``class_id`` is its id.
    Rows that repeat an id share its class.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    usable = rows.where("id is not null and text is not null").withColumn("text_key", F.sha2("text", 256))
    signed = saved(band_keys(usable, size))
    texts = saved(signed.groupBy("text_key").agg(
        F.min("id").alias("id"), F.min("bands").alias("bands"), F.min("registers").alias("registers")))

    classes = _linked_classes(usable.select("id", "text"), texts.select("id", "bands", "registers"), threshold, size)
    of_text = (texts.select("text_key", F.col("id").alias("text_id"))
               .join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
               .select("text_key", F.coalesce("component", "text_id").alias("class_id")))
    of_id = (signed.select("id", "text_key").join(of_text, "text_key")
             .groupBy("id").agg(F.min("class_id").alias("class_id")))
    return (rows.select("id").join(of_id, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")))


def keep_first_of_class(docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE_WORDS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, without the later members of each near-duplicate
    class.  Rows with a null id stay."""
    classes = near_duplicate_classes(docs, threshold, size, id_col, text_col)
    later = saved(classes.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("later_id")).distinct())
    return docs.join(broadcast_counted(later, MAX_BROADCAST_IDS), F.col(id_col) == F.col("later_id"), "left_anti")
