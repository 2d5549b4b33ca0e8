"""Turns raw documents into token ids for training, in five stages.

Each stage reads what the one before it wrote, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontamination, jaccard_join, line_dedup, pieces, quality
from lotwise.session import fresh_dir
from lotwise.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.good_documents(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of lines that came earlier; what is then empty goes."""
    found = line_dedup.without_repeats(docs).where("n_removed = 0 or trim(kept) <> ''")
    return found.withColumn("row", F.col("row").withField("text", F.col("kept"))
                            .withField("n_chars", F.length("kept").cast("long"))).select("row.*")


def one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return jaccard_join.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, with where each piece ends in its text."""
    found = pieces.encode_pieces(docs)
    return found.select("row.doc_id", "row.lang", "row.source", "encoded.ids", "encoded.ends")


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", unrepeated_lines),
    ("n-gram Jaccard join", one_per_class),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    written = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
