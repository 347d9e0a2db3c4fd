"""Quality classifier from preference pairs.

A Bradley-Terry model: the chance that one text is preferred to another is the
logistic function of the difference of their scores, and a score is a weighted sum
of the text's features.  The weights are learned from pairs of a good and a bad text;
a quantile of the scores then separates the two kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import broadcast_counted, saved, text_blocks, word_hashes

# The score of a text that is just good enough.
CUT = 0.7

# Characters by kind: each symbol and control character has its own, letters, digits and bytes beyond ASCII share theirs.
_KIND = np.arange(256)
_KIND[ord("0"):ord("9") + 1] = ord("0")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[128:] = 128
_KIND = np.unique(_KIND, return_inverse=True)[1]
KINDS = int(_KIND.max()) + 1
FEATURES = KINDS + 5


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return counts / np.maximum(totals, 1)


def text_features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each text of a block (see ``common.text_blocks``).

    Square roots of shares, so that rare ones count: of each kind of character, of words equal to the
    word before and of words seen earlier in the text.  Then the logarithm of the number of words, the
    mean letters of a word, and 1 for a text without words.
    """
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(ends))
    kinds = np.bincount(owner * KINDS + _KIND[data], minlength=texts * KINDS).reshape(texts, KINDS)
    words, firsts = word_hashes(data, ends)
    n = np.diff(firsts)
    text = np.repeat(np.arange(texts), n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words, text))
    seen = np.zeros(len(words), bool)
    seen[1:] = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeated = [np.bincount(text, again, texts), np.bincount(text[order], seen, texts)]
    letters = kinds[:, [_KIND[ord("a")], _KIND[ord("A")], _KIND[128]]].sum(axis=1)
    return np.column_stack([
        np.sqrt(_shares(kinds, np.diff(ends)[:, None])), *(np.sqrt(_shares(r, n)) for r in repeated),
        np.log1p(n) / 10, _shares(letters, n) / 10, n == 0]).astype(np.float32)


@dataclass(frozen=True)
class PreferenceModel:
    """Feature weights, and the weighted sum of a text that scores ``CUT``."""

    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance, 0 to 1, that a text is preferred, shifted so that ``cut`` gives ``CUT``."""
        margin = np.clip(features @ self.weights - self.cut, -30, 30)
        return 1 / (1 + (1 - CUT) / CUT * np.exp(-margin))


UNDECIDED = PreferenceModel(np.zeros(FEATURES), float(np.log(CUT / (1 - CUT))))


def gaps_between(good: np.ndarray, bad: np.ndarray, opponents: int, seed: int) -> np.ndarray:
    """Feature differences of pairs of a good and a bad text; each text of the larger kind is in ``opponents`` pairs."""
    rng, pairs = np.random.default_rng(seed), opponents * max(len(good), len(bad))
    better, worse = (side[rng.permutation(np.arange(pairs) % len(side))] for side in (good, bad))
    return better.astype(np.float64) - worse


def _sides(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of the good and of the bad texts of every group that has both."""
    for good, bad in zip(block.column("good").to_pylist(), block.column("bad").to_pylist()):
        if good and bad:
            yield tuple(np.frombuffer(b"".join(side), np.float32).reshape(-1, FEATURES) for side in (good, bad))


def learn_weights(groups: DataFrame, opponents: int, seed: int, penalty: float = 1e-4, max_steps: int = 30) -> np.ndarray:
    """Weights that minimise the mean logistic loss over the pairs of all ``groups``, by Newton's method.

    Each step adds up slope and curvature where the groups are; only these sums reach the driver.
    """
    weights = np.zeros(FEATURES)
    ridge = penalty * np.eye(FEATURES)
    for _ in range(max_steps):
        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FEATURES + 1, FEATURES + 1))
            for block in batches:
                for good, bad in _sides(block):
                    gaps = gaps_between(good, bad, opponents, seed)
                    wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
                    total[:-1, :-1] += (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps
                    total[:-1, -1] += gaps.T @ wrong
                    total[-1, -1] += len(gaps)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

        sums = sum(np.frombuffer(bytes(r.total)).reshape(FEATURES + 1, -1)
                   for r in groups.mapInArrow(add_up, "total binary").collect())
        curve, slope, pairs = sums[:-1, :-1], sums[:-1, -1], sums[-1, -1]
        step = np.linalg.solve(curve / pairs + ridge, penalty * weights - slope / pairs)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def quantile(values: DataFrame, column: str, share: float, n: int) -> float:
    """The quantile of the ``n`` ``values`` at ``share``, between two of them in proportion.

    An approximate quantile on either side leaves a few values near it, which are counted exactly.
    """
    near, x = 1e-3 + 2 / n, F.col(column)
    low, high = values.approxQuantile(column, [max(0.0, share - near), min(1.0, share + near)], 1e-4)
    counts = values.where(x.between(low, high)).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("n")).orderBy("x").collect()
    place = share * (n - 1) - values.where(x < low).count()
    lower, upper = (counts[i].x for i in np.searchsorted(np.cumsum([r.n for r in counts]), np.floor([place, place + 1]), "right")
                    .clip(max=len(counts) - 1))
    return float(lower + (upper - lower) * (place % 1))


def fit_preferences(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                    group_size: int = 20_000, opponents: int = 4, seed: int = 0) -> PreferenceModel:
    """Learn from the texts of ``docs`` whose ids ``labels`` marks 1 (good) or 0 (bad).

    Every label is used.  Texts meet within groups of about ``group_size``, dealt by the hash of their ids, or
    fewer and larger groups where one kind is rare; there each text of the larger kind meets ``opponents`` texts of
    the other.  The cut is the quantile of all scores at the share of bad texts.
    Null labels and ids teach nothing; if either kind is missing, every text scores 0.5.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches, "text"):
            rows = [row.tobytes() for row in text_features(data, ends)]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(rows, pa.binary())],
                                             names=["hash", "label", "features"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        broadcast_counted(saved(marked), 5_000_000), "id")
    rows = saved(texts.select(F.xxhash64("id").alias("hash"), "label", "text")
                 .mapInArrow(measure, "hash long, label int, features binary"))
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return UNDECIDED
    # With 50 texts of the rarer kind to a group on average, none is left without one.
    count = max(1, min(-(-sum(sizes.values()) // group_size), min(sizes.values()) // 50))

    def side(label: int) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("label") == label, F.col("features"))))

    groups = saved(rows.groupBy(F.pmod("hash", F.lit(count)).alias("group")).agg(side(1).alias("good"), side(0).alias("bad")))
    weights = learn_weights(groups, opponents, seed)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            features = np.frombuffer(b"".join(block.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(features @ weights)], names=["margin"])

    margins = rows.mapInArrow(weigh, "margin double")
    return PreferenceModel(weights, quantile(margins, "margin", sizes[0] / sum(sizes.values()), sum(sizes.values())))


def score_quality(docs: DataFrame, model: PreferenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is better) of the whole text of every row, and ``good``: at least ``CUT``.

    A null text counts as empty; repeated rows are scored alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches, text_col):
            scores = model.scores(text_features(data, ends))
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(scores), pa.array(scores >= CUT)],
                                             names=[id_col, "score", "good"])

    ids = docs.select(id_col, text_col)
    return ids.mapInArrow(score, f"`{id_col}` {dict(ids.dtypes)[id_col]}, score double, good boolean")
