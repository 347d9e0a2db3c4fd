"""Secret scanning with a trigram inverted index and built-in functions only.

Each rule's regular expression yields a Boolean trigram query: alternatives, each a
set of trigrams that a match must contain.  The index holds the postings (trigram,
document) of the trigrams that the rules ask for; intersecting them gives the
candidate documents, which the expression then verifies.  A rule without mandatory
trigrams scans every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op  # node types of the parsed expression
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import bound, broadcast_counted, running, saved

MAX_BROADCAST_CANDIDATES = 1_000_000
# Alternatives that one query may have; longer expansions are cut short, which only widens the candidates.
MAX_ALTERNATIVES = 64
# A match: its rule's number, where it lies in code points, and where in bytes (``first`` to ``last``).
SPAN = "struct<start:int,number:int,end:int,first:int,last:int>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches from left to right without overlap; those whose group
    ``group`` (0: the whole match) has fewer than ``min_length`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
# Formats of public services' keys, of signed tokens and of private keys.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)


def _choices(node: tuple) -> list[str] | None:
    """All strings (lower case) that a small part of an expression can match, or None."""
    kind, value = node
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is op.SUBPATTERN:
        return _product(value[3])
    if kind is op.BRANCH:
        parts = [_product(branch) for branch in value[1]]
        return None if None in parts else [s for part in parts for s in part]
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _product(value[2])
        return inner and (["", *inner] if value[0] == 0 else inner)
    return None


def _product(nodes) -> list[str] | None:
    found = [""]
    for node in nodes:
        part = _choices(node)
        if part is None or len(found) * len(part) > MAX_ALTERNATIVES:
            return None
        found = [a + b for a in found for b in part]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of mandatory trigrams (lower case), or None if a match may lack any.

    Of the expression's stretches with finitely many spellings, the one whose shortest
    spelling is longest is used.
    """
    best, current = [""], [""]
    for node in [*parser.parse(pattern), None]:
        part = node and _choices(node)
        if part and len(current) * len(part) <= MAX_ALTERNATIVES:
            current = [a + b for a in current for b in part]
        else:
            best = max(best, current, key=lambda strings: min(map(len, strings)))
            current = part or [""]
    best = max(best, current, key=lambda strings: min(map(len, strings)))
    if min(map(len, best)) < 3:
        return None
    return sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in best}, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: one row (``trigram``, id) for each asked trigram that a text has in any case."""
    low = docs.select(id_col, F.lower(text_col).alias("low"))
    present = F.filter(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)),
                       lambda t: t.isNotNull())
    return low.select(id_col, F.explode(present).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the ``kinds`` whose trigram query its postings satisfy."""
    asked = [(r.kind, n, t, len(alternative)) for r in rules
             for n, alternative in enumerate(trigram_query(r.pattern) or []) for t in sorted(alternative)]
    if not asked:
        return docs.select(id_col, F.array().cast("array<string>").alias("kinds")).limit(0)
    # A map from trigram to the alternatives that need it: the rule table is fixed and small.
    needs = F.create_map(*(x for t in sorted({a[2] for a in asked}) for x in (
        F.lit(t), F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(n).alias("alternative"), F.lit(size).alias("size"))
                            for k, n, own, size in asked if own == t)))))
    postings = trigram_postings(docs, sorted({a[2] for a in asked}), id_col, text_col)
    return (postings.select(id_col, F.explode(needs[F.col("trigram")]).alias("need"))
            .groupBy(id_col, "need").count().where(F.col("count") == F.col("need.size"))
            .groupBy(id_col).agg(F.collect_set("need.kind").alias("kinds")))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Spans of one rule's matches (see ``SPAN``)."""
    flags = "(?i)" if rule.pattern.startswith("(?i)") else ""
    pattern = rule.pattern.removeprefix("(?i)")
    # Each step takes the characters since the last match and the next match.
    step = F.lit(rf"{flags}\G([\s\S]*?)({pattern})")
    steps = F.arrays_zip(F.regexp_extract_all(text, step, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, step, F.lit(2)).alias("hit"))

    def place(at: Column, s: Column) -> tuple[Column, Column]:
        start, first = at["end"] + F.length(s["gap"]), at["last"] + F.octet_length(s["gap"])
        end, last = start + F.length(s["hit"]), first + F.octet_length(s["hit"])
        long_enough = F.length(F.regexp_extract(s["hit"], rule.pattern, rule.group)) >= rule.min_length
        return (F.struct(end.alias("end"), last.alias("last")), F.when(long_enough, F.struct(
            start.alias("start"), F.lit(number).alias("number"), end.alias("end"), first.alias("first"), last.alias("last"))))

    blocks = running(steps, F.struct(F.lit(0).alias("end"), F.lit(0).alias("last")), place, SPAN)
    return F.filter(F.flatten(blocks["results"]), lambda s: s.isNotNull())


def _scan(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``secrets`` to rows with the columns ``row``, ``id`` and ``text``."""
    found = saved(candidates(rows, rules, "id").withColumnRenamed("id", "candidate_id"))
    rows = rows.join(broadcast_counted(found, MAX_BROADCAST_CANDIDATES), F.col("id") == F.col("candidate_id"), "left")
    none = F.array().cast(f"array<{SPAN}>")
    parts = []
    for number, rule in enumerate(rules):
        likely = F.lit(True) if trigram_query(rule.pattern) is None else (
            F.col("id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)))
        # A run of one class of characters is scanned for its shortest valid length first.
        run = re.fullmatch(r"(\[[^]]+\])\+", rule.pattern)
        quick = rf"{run[1]}{{{rule.min_length}}}" if run else rule.pattern
        parts.append(F.when(likely & F.col("text").rlike(quick), _spans(F.col("text"), rule, number)).otherwise(none))
    return rows.select("row", "text", F.array_sort(F.concat(*parts)).alias("secrets"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``secrets``: every match in every text as an array of (start, number, end), sorted;
    ``number`` is the rule's place in ``rules``, ``end`` is exclusive, both ends count code points.

    A null or empty text has none.  Rows with a null id are scanned by all rules; rows
    that repeat an id are scanned one by one.
    """
    key = F.col(id_col)
    rows = docs.select(key.alias("row"), key.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _scan(rows, rules).select(F.col("row").alias(id_col), F.transform(
        "secrets", lambda s: F.struct(s["start"].alias("start"), s["number"].alias("number"), s["end"].alias("end"))).alias("secrets"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mask: str = "[secret]",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, columns unchanged, with every secret in the text replaced by ``mask``.

    Overlapping secrets get one mask.  Null texts stay null.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    text = F.col("text")
    rows = _scan(docs.select(row, F.col(id_col).alias("id"), F.col(text_col).alias("text")), rules)

    def cut(data: Column) -> Column:
        """The text between secrets with a mask after each piece, and what follows the last secret."""
        def piece(at: Column, s: Column) -> tuple[Column, Column]:
            before = F.substring(data, at + 1, s["first"] - at).cast("string")
            return F.greatest(at, s["last"]), F.when(s["first"] >= at, F.concat(before, F.lit(mask)))

        def join(blocks: Column) -> Column:
            tail = F.substring(data, F.element_at(blocks, -1)["state"] + 1, F.octet_length(data)).cast("string")
            return F.concat(F.array_join(F.flatten(blocks["results"]), ""), tail)

        return bound(running(F.col("secrets"), F.lit(0), piece, "string"), join)

    masked = bound(text.cast("binary"), cut)
    changed = F.when(text.isNull() | (F.size("secrets") == 0), text).otherwise(masked)
    return rows.select(*(changed.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
