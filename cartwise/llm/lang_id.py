"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound
into one vector by multiplying the letters' vectors, each rotated by its place in
the run; a text is the sum (bundle) of its runs, a language the sum of its texts.
A text gets the language whose bundle has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import text_blocks

DIMENSIONS = 1024
UNDETERMINED = "und"
# The prototypes are sent to every task, so their number is bounded.
MAX_LANGUAGES = 2_000
# Runs that are bound at once.
RUNS = 4096


class _Letters:
    """Per-process tables, built on first use; a letter's vector depends on its code point only.

    ``points`` gives each code point its letter in lower case, or 0 if it is none.  The row ``places[letter]`` of
    ``vectors`` starts with the vector's last two entries, so that its rotations are slices.
    """

    points: np.ndarray | None = None
    places = np.zeros(0x110000, np.int32)
    vectors = np.empty((0, DIMENSIONS + 2), np.int8)

    @classmethod
    def of(cls, text: str) -> np.ndarray:
        if cls.points is None:
            cls.points = np.array([ord(c.lower()[0]) if (c := chr(p)).isalpha() else 0 for p in range(0x110000)], np.int32)
            cls.places -= 1
        return cls.points[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]

    @classmethod
    def rows(cls, letters: np.ndarray) -> np.ndarray:
        new = np.unique(letters[cls.places[letters] < 0])
        if len(new):
            drawn = np.array([np.random.default_rng((7, int(p))).choice(np.array([-1, 1], np.int8), DIMENSIONS) for p in new])
            cls.places[new] = np.arange(len(cls.vectors), len(cls.vectors) + len(new))
            cls.vectors = np.vstack([cls.vectors, np.hstack([drawn[:, -2:], drawn])])
        return cls.places[letters]


def _letter_runs(text: str) -> np.ndarray:
    """Codes of the three-letter runs of a text between two separators; repeated separators are one."""
    s = _Letters.of(text)
    s = s[(s > 0) | np.append(True, s[:-1] > 0)].astype(np.int64)
    return s[:-2] << 42 | s[1:-1] << 21 | s[2:]


def _bundle(codes: np.ndarray) -> np.ndarray:
    """The sum of the runs' vectors."""
    codes, times = np.unique(codes, return_counts=True)
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(codes), RUNS):
        part = codes[at:at + RUNS]
        first, second, third = (_Letters.rows(part >> shift & 0x1FFFFF) for shift in (42, 21, 0))
        v = _Letters.vectors
        runs = v[:, :-2][first] * v[:, 1:-1][second] * v[:, 2:][third]
        total += times[at:at + RUNS].astype(np.float32) @ runs.astype(np.float32)
    return total


def fit_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector for each language of ``labelled``, from all its texts.

    Tasks return one sum per language and dimension; Spark adds them up.  Rows
    with a null language and texts without letters teach nothing.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, _ in text_blocks([batch], text_col):
                runs: dict[str, list[np.ndarray]] = {}
                for text, lang in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
                    runs.setdefault(lang, []).append(_letter_runs(text or ""))
                for lang, codes in runs.items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                         pa.array(_bundle(np.concatenate(codes)))], names=["lang", "dim", "total"])

    sums = (labelled.where(F.col(lang_col).isNotNull()).select(text_col, lang_col)
            .mapInArrow(bundle, "lang string, dim int, total double")
            .groupBy("lang", "dim").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dim", "total")))["total"].alias("vector"))
            .where(F.exists("vector", lambda x: x != 0)))
    rows = sums.take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: {lang_col} does not hold languages")
    vectors = {r["lang"]: np.array(r["vector"]) for r in rows}
    return {lang: (v / np.linalg.norm(v)).astype(np.float32) for lang, v in sorted(vectors.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its cosine ``score`` (0 to 1) for the whole text of every row.

    A null text or one without letters is ``und`` with score 0, as is every text
    if there are no prototypes.  Equal cosines go to the language first in the alphabet.
    """
    names, matrix = [*prototypes, UNDETERMINED], np.array([*prototypes.values()])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, _ in text_blocks([batch], text_col):
                best, score = np.full(len(block), len(names) - 1), np.zeros(len(block))
                for i, text in enumerate(block.column(text_col).to_pylist()):
                    codes = _letter_runs(text or "")
                    if len(codes) and len(matrix):
                        bundle = _bundle(codes)
                        cosines = matrix @ bundle / max(float(np.linalg.norm(bundle)), 1e-9)
                        best[i] = cosines.argmax()
                        score[i] = min(1.0, max(0.0, float(cosines.max())))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array([names[b] for b in best]), pa.array(score)],
                    names=[id_col, "lang_pred", "score"])

    ids = docs.select(id_col, text_col)
    return ids.mapInArrow(predict, f"`{id_col}` {dict(ids.dtypes)[id_col]}, lang_pred string, score double")
