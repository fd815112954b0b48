"""From raw documents to packed training sequences.

Stages run in order. Each takes the documents that the one before kept, written
to the session's shared folder and read again; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.llm.decontamination import without_benchmark_text
from fleetcost.llm.line_dedup import drop_similar_lines
from fleetcost.llm.packing import pack_documents
from fleetcost.llm.quality_classifier import learn_quality, score_quality
from fleetcost.llm.similarity_join import one_of_each_group
from fleetcost.llm.store import stored
from fleetcost.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is under 0.3."""
    model = learn_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, model).where("score >= 0.3").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar lines; documents stay, with less text, unless nothing is left."""
    shorter = drop_similar_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return shorter.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words from the benchmark."""
    return without_benchmark_text(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
