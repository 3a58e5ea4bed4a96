"""Corpus reports: each applies one operator to its whole table.

Every function takes ``(spark, data_dir)`` and reads the tables it needs from
``data_dir``.  Texts, spans and tokens stay with the operators; the reports
return ids, counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .language import learn_prototypes, predict_language
from .lm_scoring import score_texts
from .mixing import mix_sources, tempered_weights
from .packing import pack_documents
from .passages import shared_passages
from .pii import KINDS, find_personal_data
from .quality_model import describe_texts, learn_quality, score_quality
from .quality_rules import judge_quality
from .simhash import near_duplicates
from .topk import top_inner_products
from .url_rules import ALLOW, BLOCK, judge_urls

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

LEAST_QUALITY = 0.3
"""Texts with this chance of being good, or a higher one, count as good."""


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fold number that depends on the id alone, so it never changes between runs."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model that learned from nine tenths of them."""
    docs = _read(spark, data_dir, "documents")
    scores = score_texts(docs, training=fold("doc_id", 10) != 0)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix in which each source weighs the square root of its size.

    One row per copy, in the order of the mix."""
    docs = _read(spark, data_dir, "documents")
    mix = mix_sources(docs, tempered_weights(docs, "source", F.length("text"), exponent=0.5))
    return mix.select("doc_id", "source", "lang", F.col("mix_copy").alias("copy"),
                      F.length("text").cast("long").alias("length"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in each document: plain finds by kind, and all finds as text.

    A span is written ``kind:start:end``; spans are joined by commas."""
    found = find_personal_data(_read(spark, data_dir, "documents").select("doc_id", "text"))
    written = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    place = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("nth"),
                               s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("plain_spans", "hidden_spans"), place))
    count = lambda kind: F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(F.transform("plain_spans", written), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform(every, written), ",").alias("spans"),
        F.size("hidden_spans").cast("long").alias("n_hidden"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, on a grid of 1/64."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = (_read(spark, data_dir, "embeddings").filter(F.col("embedding").isNotNull() & finite)
               .select("vec_id", F.transform(x, lambda v: F.floor(64 * v)).alias("vector")))
    found = top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near-duplicates."""
    groups = near_duplicates(_read(spark, data_dir, "documents").select("doc_id", "text"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two thirds of them."""
    docs = _read(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    found = predict_language(docs.select("doc_id", "text"), learn_prototypes(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept for training."""
    judged = judge_quality(_read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    found = shared_passages(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumnsRenamed({"id": "doc_id", "other_id": "other_doc_id"}).select(
        "doc_id", "passage_start", "passage_end", "start", "end", "other_doc_id", "other_start", "other_end", "match")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, by trees that learned from four fifths of the labelled ones."""
    held_out = fold("doc_id", 5) == 0
    described = materialize(describe_texts(_read(spark, data_dir, "documents").select("doc_id", "text")), "quality-statistics")
    labels = _read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    trees = learn_quality(described.filter(~held_out).join(labels, "doc_id"))
    score = F.col("quality_score")
    return score_quality(described, trees).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= LEAST_QUALITY).cast("int").alias("predicted"))
