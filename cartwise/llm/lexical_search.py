"""Ranked lexical search: the best documents for each of a set of queries.

Documents are scored term at a time, rarest term first.  While a document that has none of
the terms so far could still reach the k-th best partial score, each new document gets an
accumulator; after that only documents that have one are updated, with their exact scores.
Tasks do this on blocks of documents and keep the best of each query; Spark merges these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import saved, text_blocks, word_hashes

# Postings of a block of documents that are scored together.
BLOCK_POSTINGS = 1 << 20
# Distinct terms of the queries that are searched for together; each task holds one set.
MAX_TERMS = 1 << 20
# Groups in which the tasks' results for one query are cut to the best k, before the last cut.
MERGE_GROUPS = 32
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Queries:
    """Distinct terms (sorted hashes) of some queries; for each query its terms' places and how often it has each."""

    numbers: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


def _postings(data: np.ndarray, ends: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, term and number of occurrences of each term of ``vocabulary`` in each text, and all texts' lengths in terms."""
    words, firsts = word_hashes(data, ends)
    texts = np.repeat(np.arange(len(ends) - 1), np.diff(firsts))
    term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[term] == words
    pairs, times = np.unique(texts[known] * len(vocabulary) + term[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times, np.diff(firsts)


class BlockIndex:
    """Postings of a block of documents by term, each with what it adds to a score."""

    def __init__(self, document: np.ndarray, term: np.ndarray, gain: np.ndarray, size: int):
        order = np.argsort(term, kind="stable")
        self.document, self.gain, self.size = document[order], gain[order], size
        self.terms, self.first = np.unique(term[order], return_index=True)
        self.last = np.append(self.first[1:], len(term))
        self.most = np.maximum.reduceat(self.gain, self.first) if len(term) else self.gain

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all that belong to the best ``k`` and score ``floor`` or more.

        ``terms`` come rarest first, ``times`` says how often the query has each.
        """
        place = np.searchsorted(self.terms, terms)
        here = self.terms[np.minimum(place, len(self.terms) - 1)] == terms if len(self.terms) else np.zeros(len(terms), bool)
        place, times = place[here], times[here]
        # What a document can still gain from this term and all later ones.
        left = np.cumsum((self.most[place] * times)[::-1])[::-1]
        partial = np.zeros(self.size, np.int64)
        holders: np.ndarray | None = None
        for at, n, bound in zip(place, times, left):
            documents, gains = (x[self.first[at]:self.last[at]] for x in (self.document, self.gain))
            if holders is None and bound < max(floor, np.partition(partial, -k)[-k] if self.size >= k else 0):
                holders = np.flatnonzero(partial)
            if holders is None:
                partial[documents] += n * gains
            else:
                found = np.minimum(np.searchsorted(documents, holders), len(documents) - 1)
                has = documents[found] == holders
                partial[holders[has]] += n * gains[found[has]]
        if holders is None:
            holders = np.flatnonzero(partial)
        return holders, partial[holders]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal scores by id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _query_sets(queries: DataFrame) -> Iterator[Queries]:
    """The queries' terms in sets of about ``MAX_TERMS``, so that no task holds more."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches, "text"):
            words, firsts = word_hashes(data, ends)
            lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column(0), lists], names=["number", "words"])

    rows: list = []
    held = 0
    for row in queries.select("number", "text").mapInArrow(split, "number long, words array<long>").toLocalIterator():
        if row.words:
            rows.append((row.number, *np.unique(np.array(row.words, np.int64).view(np.uint64), return_counts=True)))
            held += len(rows[-1][1])
        if held >= MAX_TERMS:
            yield _as_set(rows)
            rows, held = [], 0
    if rows:
        yield _as_set(rows)


def _as_set(rows: list) -> Queries:
    vocabulary = np.unique(np.concatenate([words for _, words, _ in rows]))
    return Queries([number for number, _, _ in rows], vocabulary,
                   [np.searchsorted(vocabulary, words) for _, words, _ in rows], [times for _, _, times in rows])


def _statistics(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and the documents that hold each term of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for _, data, ends in text_blocks(batches, "text"):
            _, term, _, lengths = _postings(data, ends, vocabulary)
            totals[:-2] += np.bincount(term, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        what = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(what), pa.array(totals[what])], names=["what", "n"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for what, n in texts.select("text").mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n")).collect():
        totals[what] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _search_set(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Each task's best ``k`` documents for every query of the set."""
    n, length, holders = _statistics(texts, queries.vocabulary)
    weights = np.floor(1000 * np.log((2.0 * n + 2) / (2.0 * holders + 1))).astype(np.int64)
    orders = [np.argsort(holders[terms], kind="stable") for terms in queries.terms]
    sent = texts.sparkSession.sparkContext.broadcast(
        (queries.numbers, queries.vocabulary, weights,
         [(terms[o], times[o]) for terms, times, o in zip(queries.terms, queries.times, orders)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, vocabulary, weights, wanted = sent.value
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
        ids: list[np.ndarray] = []
        parts: list[tuple[np.ndarray, ...]] = []
        size = postings = 0

        def score_block() -> None:
            index = BlockIndex(*map(np.concatenate, zip(*parts)), size)
            own = np.concatenate(ids)
            for q, (terms, times) in enumerate(wanted):
                floor = int(found[q][1][-1]) if len(found[q][1]) == k else 1
                documents, scores = index.search(terms, times, k, floor)
                if len(scores) and scores.max() >= floor:
                    found[q] = best(np.append(found[q][0], own[documents]), np.append(found[q][1], scores), k)

        for block, data, ends in text_blocks(batches, "text"):
            document, term, times, lengths = _postings(data, ends, vocabulary)
            slowness = 75 + 25 * lengths * n // max(length, 1)
            gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * slowness[document]))
            ids.append(block.column("id").fill_null(_NO_ID).to_numpy())
            parts.append((document[gain > 0] + size, term[gain > 0], gain[gain > 0]))
            size, postings = size + len(lengths), postings + len(term)
            if postings + size >= BLOCK_POSTINGS:
                score_block()
                ids, parts, size, postings = [], [], 0, 0
        if size:
            score_block()
        number = np.repeat(numbers, [len(i) for i, _ in found])
        documents, scores = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(documents, mask=documents == _NO_ID), pa.array(scores)], names=["number", "id", "score"])

    return texts.mapInArrow(search, "number long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries``, ranked from 1.

    Terms are runs of letters, digits and characters beyond ASCII, only A-Z lower-cased; they are compared
    by 64-bit hashes.  With N documents that have terms, L terms in all and n in a document, a term found
    in ``df`` documents weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``.  A document that has it ``tf``
    times gains ``w * (10**9 tf div (1000 tf + 12 m))``, where ``m = 75 + 25 n N div L``, once for each time
    the query has the term.

    Ids of documents are whole numbers; equal scores are ranked by them, null last.  Null texts have no
    terms; a query without terms, or whose terms no document has, gets no rows.  Repeated documents and
    queries count and are ranked once each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = saved(queries.select(F.monotonically_increasing_id().alias("number"), F.col(query_id_col).alias("query"),
                                 F.col(query_text_col).alias("text")))
    found = asked.select("number", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    for some in _query_sets(asked):
        found = found.union(_search_set(texts, some, k))
    order = (F.col("score").desc(), F.col("id").asc_nulls_last())
    group = F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS))
    few = (found.withColumn("rank", F.row_number().over(Window.partitionBy("number", group).orderBy(*order)))
           .where(F.col("rank") <= k).drop("rank"))
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*order))).where(F.col("rank") <= k)
    return (ranked.join(asked.select("number", "query"), "number")
            .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
