"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (
    decontaminate,
    html_text,
    lang_id,
    lexical_search,
    near_dup,
    packing,
    preference,
    quality,
    repeats,
    secret_scan,
    sharding,
    vector_codes,
    warc,
)
from cartwise.session import checkpoint_dir

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fixed quarter, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards by its id, with the shard it would have among 41."""
    docs = _table(spark, data_dir, "documents")
    return (sharding.shard_documents(docs, [1.0] * SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    prototypes = lang_id.fit_prototypes(docs.where(~_held_out()))
    return lang_id.identify_language(docs, prototypes).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the credentials in every document."""
    rules = secret_scan.BASE_RULES + secret_scan.MORE_RULES
    names, base = F.array(*(F.lit(r.kind) for r in rules)), len(secret_scan.BASE_RULES)

    def count(number: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["number"] == number)).cast("long")

    def spell(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["number"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    return secret_scan.find_secrets(_table(spark, data_dir, "documents"), rules).select(
        "doc_id", *(count(n).alias(f"n_{rules[n].kind}") for n in range(base)),
        F.sha2(spell(F.filter("secrets", lambda s: s["number"] < base)), 256).alias("base_sha256"),
        spell(F.col("secrets")).alias("spans"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each capture."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, content=False))

    def number(name: str) -> Column:
        return warc.metadata_field(F.col("metadata"), name).cast("long")

    return captures.select(
        number("page").alias("page_id"), number("payload-bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        number("first-page").alias("refers_to"), F.col("response.target_uri").alias("target_uri"))


def assess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = quality.assess_quality(_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document overlaps with the benchmark's items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.pack_sequences(_table(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dup.near_duplicate_classes(_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return (html_text.extract_text(pages, html_text.fit_labeller(pages))
            .withColumn("n_chars", F.length("text").cast("long")))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = preference.fit_preferences(docs, _table(spark, data_dir, "labels").where(~_held_out()), "quality")
    return preference.score_quality(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as 16 bytes, with its error and a digest of the codebooks."""
    vectors = vector_codes.usable_vectors(_table(spark, data_dir, "embeddings"))
    books = vector_codes.train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return (vector_codes.encode_vectors(vectors, books)
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
