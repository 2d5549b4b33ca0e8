"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and returns a DataFrame over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontamination, importance, jaccard_join, licenses, line_dedup, neighbours, packing
from lotwise.llm import personal_data, pieces, quality, token_counts, web_archive
from lotwise.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages of lines that came earlier."""
    found = line_dedup.without_repeats(_table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in windows of ten words of benchmark items."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("row.doc_id", F.col("found").alias("f")).select(
        "doc_id", "f.n_words", F.size("f.hit").cast("long").alias("n_hit"), F.size("f.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("f.items", ","), 256).alias("items_sha256"), (F.size("f.hit") > 0).alias("contaminated"),
        "f.items", "f.longest_words", "f.longest_start", "f.longest_item")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Traits of each document, and whether it is kept."""
    rated = quality.rated_documents(_table(spark, folder, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rated.select("doc_id", *[f"traits.{n}" for n in names], "base_failed", "kept", "chance")


def near_duplicate_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    found = jaccard_join.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("key.id").alias("doc_id"), F.col("class_key.id").alias("class_id"),
                        F.col("copy_key.id").alias("copy_id"), "n_links", "n_copies")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts of the firm kinds and all spans."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document and the text they decode to, as digests, and the
    ``piece_ends``: where each piece ends in the text's bytes, as little-endian
    unsigned 32-bit numbers."""
    found = pieces.encode_pieces(_table(spark, folder, "documents"))
    return found.select("row.doc_id", (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("encoded.ids", 256).alias("ids_sha256"),
                        F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
                        F.col("encoded.ends").alias("piece_ends"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over ``limit`` tokens."""
    docs = _table(spark, folder, "documents")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_counts.token_count(spark, F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, as an ordered capture history."""
    found = web_archive.archived(_table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.licences(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by their likeness to the benchmark, a tenth of them drawn."""
    found = importance.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
