"""Jobs over an export folder: each reads its tables, applies one operator to all rows and returns the result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from . import (contamination, filters, language, mixing, neardups, pieces, quality, ranking, substrings,
               vectors, warc)
from .samples import fold

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside fold 0.

    ``held_out`` tells which documents the training never saw, for measuring it.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(fold("doc_id") != 0)
    model = quality.fit_quality(documents, labels)
    return quality.score_quality(documents, model, output="score").select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 0 that name theirs."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(documents.where(fold("doc_id") != 0))
    return language.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside passages that an earlier document holds too, and a digest of the rest."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents"))
    joined = F.trim(F.regexp_replace("kept_text", WHITE_SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"), "removed")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes, and into which shards."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(documents).select("doc_id", "mix.*")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and return one row per capture.

    The archives are written to a new folder beside the session's checkpoints.
    """
    archives = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    warc.write_archives(_table(spark, folder, "pages"), archives)
    # A revisit has no payload of its own; its headers tell the size and digest of the one it repeats.
    is_revisit = F.col("record_type") == "revisit"
    records = warc.read_archives(spark, archives).withColumns({
        "payload_bytes": F.when(is_revisit, F.regexp_extract("header", r"(?i)\bContent-Length: (\d+)", 1).cast("long"))
        .otherwise(F.octet_length("payload").cast("long")),
        "payload_digest": F.when(is_revisit, F.substring_index("declared_digest", ":", -1))
        .otherwise(warc.base32_sha1(F.col("payload"))),
        "notes": F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))}).drop("payload")
    note = lambda name: F.regexp_extract("metadata.notes", rf"(?:^|\n){name}: (-?\d+)", 1)
    return warc.assemble_captures(records).select(
        F.nullif(note("page-id"), F.lit("")).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.nullif(note("refers-to-page-id"), F.lit("")).cast("long").alias("refers_to"), "target_uri", "record_id",
        "request", "metadata")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label: links per vector and the component each belongs to."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest whole-number inner product for every fiftieth vector."""
    return vectors.nearest_by_product(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document kept of each."""
    return neardups.near_duplicates(_table(spark, folder, "documents"))


def default_vocabulary() -> pieces.Vocabulary:
    """The 32,000 pieces in the folder that the environment variable TOKENIZER_DIR names."""
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    vocabulary = default_vocabulary()
    encoded = pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return pieces.decode_texts(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, per language."""
    return filters.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def documents_for_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages that benchmark items hold too, and which items."""
    found = contamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                             _table(spark, folder, "benchmark"))
    of = "contamination"
    return found.select("doc_id", F.col(f"{of}.n_terms").alias("n_words"), F.col(f"{of}.n_hit").alias("n_hit"),
                        F.size(f"{of}.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(f"{of}.items", ","), 256).alias("items_sha256"),
                        (F.col(f"{of}.n_hit") > 0).alias("contaminated"), F.col(f"{of}.runs").alias("runs"))
