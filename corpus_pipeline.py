"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and writes its result
as a table in the shared folder before the next one starts, so a lost executor
costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdengine.llm.language import NO_LANGUAGE, learn_prototypes, predict_language
from mdengine.llm.mixing import mix_sources, tempered_weights
from mdengine.llm.packing import pack_documents
from mdengine.llm.pii import mask_personal_data
from mdengine.llm.simhash import near_duplicates
from mdengine.llm.url_rules import build_filter
from mdengine.session import materialize

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


LEAST_FIT, JUDGED_LENGTH = 0.08, 200
"""Texts of this length or more whose cosine with every learned language is lower fit none of them."""


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language, and name the language of the others.

    Null texts, those without a letter, and longer ones that fit no learned language go.  A
    missing ``lang`` is filled in with the predicted one.  Where no document names its
    language there is nothing to compare with, and all texts with a letter stay as they are.
    Repeated rows are each judged; an empty table stays empty."""
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, prototypes)
    fits = (F.col("lang_score") >= LEAST_FIT) | (F.length("text") < JUDGED_LENGTH)
    return (found.filter((F.col("lang_pred") != NO_LANGUAGE) & fits)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Different texts that share an id are documents of their own; rows without an id all stay."""
    text_hash = F.xxhash64("text")
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash.alias("text_hash")))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), shingle=4, radius=4, id_col="key")
    keys = materialize(groups.groupBy("key.doc_id", "key.text_hash").agg(
        F.first(F.col("component_id") < F.col("key")).alias("later"), F.count(F.lit(1)).alias("rows")), "pipeline-groups")
    same = lambda other: (docs["doc_id"] == other["doc_id"]) & (text_hash == other["text_hash"])
    dropped = materialize(keys.filter("later").select("doc_id", "text_hash"), "pipeline-dropped")
    repeated = keys.filter("not later and rows > 1").select("doc_id", "text_hash")
    # The filter lets most kept texts pass without a shuffle; the join decides on the others.
    mixed = lambda id_, hash_: F.xxhash64(id_, hash_)
    likely = build_filter(dropped.select(mixed("doc_id", "text_hash").alias("key")), dropped.count()).has(mixed("doc_id", text_hash))
    kept = docs.filter(~likely).unionByName(docs.filter(likely).join(dropped, same(dropped), "left_anti"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, same(repeated), "left_anti").unionByName(
            docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in place of each e-mail address, IP address, card and phone number.

    Null and empty texts stay as they are; repeated rows are each masked."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_even_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources differ less in size.

    A null source is one of its own.  Null and empty texts have no weight but may be
    repeated or left out like the others of their source; repeated rows are drawn alike."""
    weights = tempered_weights(docs, "source", F.length("text"), exponent=0.5)
    return mix_sources(docs, weights).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens.

    A null or empty text is an end token alone; repeated rows are each packed."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_to_even_sources),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
