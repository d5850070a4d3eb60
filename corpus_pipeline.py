"""From crawled documents to training sequences, in five stages.

Each stage takes what the stage before it kept. All but the last return the
columns of ``documents``; the last returns the documents' vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.llm import decontamination, piece_sampling, secrets
from cropsignal.llm.near_duplicates import near_duplicates
from cropsignal.llm.queries import LEAST_QUALITY, fitted_quality_model, tokenizer_file
from cropsignal.llm.stored import stored
from cropsignal.llm.tables import share_package, table


def _row_id() -> Column:
    """The document's id, or one drawn from its text if it has none.

    Drawn ids lie in the upper half of the positive numbers, so that a document with an id of
    its own is kept before its copies without one.
    """
    half = 2 ** 62
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(half) + F.pmod(F.xxhash64("text"), F.lit(half)))


def _without(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``docs`` but for those whose row ids ``found`` lists as ``doc_id``."""
    out = stored(found.select(F.col("doc_id").alias("found_id")).distinct(), name)
    return docs.join(out, _row_id() == F.col("found_id"), "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = fitted_quality_model(docs, table(spark, base_dir, "labels"))
    return model.keep(docs, LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows with the same id and text are one document."""
    share_package(spark)
    copies = near_duplicates(docs.withColumn("doc_id", _row_id())).where("not kept")
    return _without(docs, copies, "copies").dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that are contaminated with benchmark passages."""
    found = decontamination.contamination(docs.withColumn("doc_id", _row_id()), table(spark, base_dir, "benchmark"))
    return _without(docs, found.where(decontamination.is_contaminated()), "contaminated")


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    share_package(spark)
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Segment every document into sampled vocabulary pieces that decode to its text."""
    share_package(spark)
    return piece_sampling.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", remove_secrets),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
