"""Turn a raw text corpus into packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that the next one gets, with
the same columns; the last returns the pieces of the packed sequences. ``run`` stores the result
of each stage, so that a stage starts from files and not from the plans before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.language import UNDETERMINED, identify_language, train_language_model
from rentwise.llm.lines import drop_boilerplate
from rentwise.llm.mixing import draw_mix, mix_sources, repeating_weights
from rentwise.llm.packing import pack_documents
from rentwise.llm.queries import END_ID, MIX_WEIGHTS, tokenizer_path
from rentwise.llm.simhash import keep_one_per_group
from rentwise.llm.tables import free_name, saved
from rentwise.sources.io import source_location


#: Lowest score with which a predicted language replaces a label; below it, very short texts are often misjudged.
SURE = 0.6


def language_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without any language (NULL, or no letter), and set ``lang`` to the language of the others.

    A label stays only where the prediction scores less than ``SURE``; without a label any prediction counts. When no document has a label there is nothing to learn from, and ``lang`` stays NULL.
    """
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    known = identify_language(docs, train_language_model(docs), lang_as=lang, score_as=score)
    found = F.nullif(lang, F.lit(UNDETERMINED))
    decided = F.coalesce(F.when(F.col(score) >= SURE, found), "lang", found)
    return known.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", decided).drop(lang, score)


def line_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take the boilerplate lines of each source out of its documents."""
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs, shingle_words=4, max_distance=4)


def mixing_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents until each source has its share of the mix; some come twice, some not at all."""
    return draw_mix(docs, mix_sources(docs, repeating_weights(docs, MIX_WEIGHTS)))


def packing_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path(), END_ID)


STAGES = [
    ("language ID", language_stage),
    ("line dedup", line_stage),
    ("SimHash near-dedup", near_duplicate_stage),
    ("source mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return what the last one made."""
    docs = spark.read.parquet(source_location(source_dir, "documents"))
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir))
    return docs
