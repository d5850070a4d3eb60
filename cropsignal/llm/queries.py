"""One job per operator over the tables of a corpus, (spark, base_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsignal.llm import (byte_pairs, collocations, decontamination, licenses, piece_sampling, quality_model,
                            quality_rules, secrets, token_alignment, token_counts, token_files, warc)
from cropsignal.llm.near_duplicates import near_duplicates
from cropsignal.llm.stored import stored
from cropsignal.llm.tables import table
from cropsignal.session import scratch_location

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fitted_quality_model(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """A quality model learnt from the labels that are not held out."""
    return quality_model.fit(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality."""
    docs = table(spark, base_dir, "documents")
    model = fitted_quality_model(docs, table(spark, base_dir, "labels"))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score",
                                    (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    found = secrets.find_secrets(table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda x: x.kind == kind)).cast("bigint")
    plain = F.filter("found", lambda x: x.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(secrets.written(plain), 256).alias("base_sha256"),
                        secrets.written("found").alias("spans"), count("issued").alias("n_issued"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find benchmark passages in every document."""
    found = decontamination.contamination(table(spark, base_dir, "documents"),
                                          table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near-duplicate documents and keep one of each group."""
    return near_duplicates(table(spark, base_dir, "documents"))


def sampled_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment every document into sampled vocabulary pieces and check that they decode to its text."""
    return piece_sampling.sample_pieces(table(spark, base_dir, "documents"),
                                        tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    files = warc.write_archives(table(spark, base_dir, "pages"), scratch_location(spark, "llm-archives"))
    found = warc.read_archives(files).where("error is null")
    return found.select(warc.page_key("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", warc.page_key("refers_to").alias("refers_to"))


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's tokens to record files in order of id and read the files back."""
    index = token_files.write_token_files(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                          scratch_location(spark, "llm-tokens"))
    return token_files.read_token_files(index)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by rules learnt from labelled documents."""
    found = stored(quality_rules.text_statistics(table(spark, base_dir, "documents")), "statistics")
    rules = quality_rules.learn(found, table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (found.withColumn("base_failed", failed).withColumn("rule", rules.verdict())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recognise the licences that every document names."""
    return licenses.find_licenses(table(spark, base_dir, "documents"))


def token_counts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every document's tokens before and after its repeated lines are taken out."""
    docs = token_counts.repeated_line_edits(table(spark, base_dir, "documents"))
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), edits="edits")


def byte_pair_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by byte pairs, decode the tokens and fingerprint both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(table(spark, base_dir, "documents"), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_correspondence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align every document's tokens of two tokenizers and weigh the links by their counts in the corpus."""
    found = token_alignment.align_tokens(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                         tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the phrases of each language whose words belong together."""
    return collocations.collocations(table(spark, base_dir, "documents"))
