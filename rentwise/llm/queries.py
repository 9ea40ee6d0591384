"""The operators of this package applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.infill import frame_texts, infill_texts
from rentwise.llm.language import held_out, identify_language, train_language_model
from rentwise.llm.lines import drop_boilerplate
from rentwise.llm.mixing import mix_sources, repeating_weights
from rentwise.llm.near_vectors import near_vectors
from rentwise.llm.packing import pack_documents
from rentwise.llm.passages import drop_repeated_passages
from rentwise.llm.secrets import KINDS, find_secrets, frequent_identifiers
from rentwise.llm.shards import assign_shards
from rentwise.llm.simhash import simhash_groups
from rentwise.llm.vector_search import nearest_vectors
from rentwise.sources.io import source_location

#: Weights of the sources in the training mix, dealt to them in turn.
MIX_WEIGHTS = [3, 1, 2]
SHARD_BYTES = 128 * 1024 * 1024
TOKENIZER_FILE = "word_bpe_49k.json"
#: The id that ends each document in a packed sequence.
END_ID = 1
#: Draws where texts are cut for infilling.
INFILL_SEED = 7


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_location(source_dir, name))


def tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.98."""
    return near_vectors(_table(spark, source_dir, "embeddings"), min_cosine=0.98)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def neighbour_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash_groups(_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats 20 or more words in a row, and a digest of what stays."""
    cleaned = drop_repeated_passages(_table(spark, source_dir, "documents"), window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, none larger than 128 MB of text."""
    return assign_shards(_table(spark, source_dir, "documents"), SHARD_BYTES)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), tokenizer_path(), END_ID).drop("ids")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    docs = _table(spark, source_dir, "documents")
    mixed = mix_sources(docs, repeating_weights(docs, MIX_WEIGHTS), total_share=1.5, max_passes=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish_times")


def site_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines of each document are boilerplate of its site, and a digest of the others."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text", F.col("text").alias("given"))
    lines = lambda text: F.when(F.length(text) > 0, F.size(F.split(text, "\n"))).otherwise(0).cast("long")
    cleaned = drop_boilerplate(docs).withColumn("n_lines", lines(F.col("given")))
    return cleaned.select("doc_id", "n_lines", (F.col("n_lines") - lines(F.col("text"))).alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by format, a digest of these spans, and all spans."""
    docs = _table(spark, source_dir, "documents")
    found = find_secrets(docs, identifiers=frequent_identifiers(docs))
    base = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS[:-1]], F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut between lines into prefix, middle and suffix: the parts' sizes, and digests of the rearranged and the rebuilt text."""
    return infill_texts(frame_texts(_table(spark, source_dir, "documents")), INFILL_SEED).drop("output")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
