"""Prepares a text corpus for training: filters, removes near-duplicates and
secrets, and packs what remains into token sequences.

``STAGES`` lists the steps in order.  Each takes the documents its predecessor
kept and returns documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.near_duplicates import one_of_each_group
from storemart.llm.packing import pack_documents
from storemart.llm.quality import fit_quality_model, quality_scores
from storemart.llm.samples import free_name
from storemart.llm.secret_scan import redact_secrets
from storemart.llm.toxicity import fit_toxicity_model, toxicity_scores
from storemart.session import stash

MOST_TOXIC, LEAST_QUALITY = 0.5, 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than ``MOST_TOXIC``, as learned from the labels."""
    model = fit_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "_score")
    return toxicity_scores(docs, model, score).where(F.col(score) < MOST_TOXIC).drop(score)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents at least as likely good as ``LEAST_QUALITY``, as learned from the labels."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "_score")
    return quality_scores(docs, model, score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near-duplicates."""
    return one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and lengths counted anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the remaining documents, packed into sequences."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_near_duplicates),
          ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs
