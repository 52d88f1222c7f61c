"""Turns raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, source folder) and works on what the stage before
kept.  `run` stores every stage's result as Parquet and reads it back, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm import bpe, language_id, line_dedup, phrase_index, simhash
from estatelab.operators.joins import materialize
from estatelab.session import output_root

ROW = "row_number_in_stage"


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters or whose language the classifier can't tell."""
    found = language_id.identify(docs, language_id.fit_languages(docs))
    return found.where("not rejected").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text and bring n_chars up to date."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """docs with a number for each row, stored so that it never changes; ids can be null or repeated."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id; a null id comes last."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows, id_column=ROW).select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    least = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("least"))
    return rows.join(materialize(least.select(F.col("least")[ROW].alias(ROW))), ROW, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark items cover a twentieth or more."""
    rows = _numbered(docs)
    found = phrase_index.contamination(rows, spark.read.parquet(f"{source_dir}/benchmark.parquet"), id_column=ROW)
    return rows.join(materialize(found.where("contaminated").select(ROW)), ROW, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in TOKENIZER_DIR."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns doc_id and tokens of those kept."""
    folder = os.path.join(output_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
