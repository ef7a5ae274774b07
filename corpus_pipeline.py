"""From raw documents to encoded training text.

``run`` applies the stages of ``STAGES`` in order. Each stage is a function of the
session, the documents its predecessor kept, and the export folder for further
tables. Its result is written before the next stage reads it, so a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import mixing, neardups, pieces, quality, substrings
from freightlens.llm.queries import default_vocabulary
from freightlens.session import ensure_checkpoint_dir

LEAST_QUALITY = 0.3


def with_own_keys(docs: DataFrame) -> DataFrame:
    """Add ``_key``, a number that no two rows share and that rises with the document id.

    Stages that compare documents take rows with equal keys for one document. Where
    ids repeat or are missing, the rows are therefore sorted by id and numbered.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    ensure_checkpoint_dir(docs.sparkSession)
    # The random number only spreads rows that are equal in every column over the tasks.
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.xxhash64(*docs.columns), F.rand(1)]
    return docs.orderBy(*order).withColumn("_key", F.monotonically_increasing_id()).checkpoint()


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score, learned from the labelled ones, is too low."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score_quality(docs, model, output="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of it."""
    keyed = with_own_keys(docs)
    dropped = neardups.near_duplicates(keyed, key="_key").where("not kept").select("_key")
    return keyed.join(dropped, "_key", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; the texts get shorter, no document goes."""
    others = [name for name in docs.columns if name not in ("text", "n_chars")]
    cut = substrings.remove_repeats(with_own_keys(docs), key="_key", carry=others).withColumn("text", F.col("kept_text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its target asks, shuffled into shards."""
    return mixing.write_order(mixing.mix_sources(docs)).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    encoded = pieces.encode_texts(docs, default_vocabulary())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of an export folder and return the last result.

    Results lie in a new folder beside the session's checkpoints.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
