"""Declared schemas of the plant's tables and a loader that uses them.

Every table is read with its declared schema (no inference) so that a missing or
retyped column fails at once and the scan reads only the columns a query uses.
Timestamps are zone-less (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, I, TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "indent": _schema(("indent_id", L), ("indent_date", TS), ("created_at", TS)),
    "indent_items": _schema(
        ("indent_item_id", L), ("indent_id", L), ("farmer", L), ("expected_count", D),
        ("expected_qty", D), ("expected_price", D), ("created_at", TS)),
    "grn": _schema(("grn_id", L), ("indent_no", L), ("grn_date", TS), ("created_at", TS)),
    "grn_items": _schema(
        ("grn_item_id", L), ("grn_id", L), ("indent_id", L), ("indent_item_id", L),
        ("lot_number", S), ("plant_lot_number", S), ("quantity", D), ("count", D), ("price", D),
        ("boxes", D), ("received_boxes", D), ("soft_percentage", D), ("fungus_percentage", D),
        ("antibiotic_test", D), ("loose_shell", D), ("vi_inspection", S), ("rm_inspection", S),
        ("created_at", TS)),
    "pp_grading": _schema(
        ("session_id", L), ("lot_id", L), ("lot_name", S), ("crate_weight", D), ("status", S),
        ("tenant_id", S), ("location_id", S), ("closed_at", TS), ("created_at", TS)),
    "pp_grading_readings": _schema(
        ("session_id", L), ("bin_number", I), ("sequence_number", L), ("sale_order", S),
        ("product_sku", S), ("count", D), ("weight", D), ("crates", I), ("location_id", S),
        ("location_name", S), ("epoch", L), ("epoch_date", TS), ("created_at", TS)),
    "pp_soaking": _schema(
        ("session_id", L), ("tenant_id", S), ("unit_id", S), ("tub_number", I), ("sale_order", S),
        ("sku", S), ("additives", S), ("brand", S), ("process_type", S), ("status", S),
        ("soak_started_at", TS), ("closed_at", TS), ("soak_time", D), ("crate_weight", D),
        ("soakin_count", D), ("created_at", TS)),
    "pp_soaking_lot": _schema(
        ("session_id", L), ("lot_number", S), ("grading_lot_id", L), ("count", D), ("created_at", TS)),
    "pp_soaking_readings": _schema(
        ("session_id", L), ("tub_number", I), ("sequence_number", L), ("weight", D), ("crates", I),
        ("location_id", S), ("location_name", S), ("epoch", L), ("epoch_date", TS), ("created_at", TS)),
    "pp_packing": _schema(
        ("session_id", L), ("unit_id", S), ("product_sku", S), ("customer_po", S),
        ("packing_style", S), ("net_weight", D), ("min_weight", D), ("no_of_pouches", I),
        ("pouch_weight", D), ("min_glaze", D), ("max_glaze", D), ("created_at", TS)),
    "pp_packing_master_readings": _schema(
        ("session_id", L), ("unit_id", S), ("sequence_number", L), ("weight", D),
        ("weight_limit", D), ("created_at", TS)),
    "pp_packing_reading": _schema(
        ("id", L), ("session_id", L), ("unit_id", S), ("created_at", TS)),
}

# Tables some plants also record; operators use them when they are present.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "pp_grading_grades": _schema(
        ("session_id", L), ("bin_number", I), ("count", D), ("uniformity_ratio", D), ("created_at", TS)),
    "pp_soaking_temperature": _schema(
        ("session_id", L), ("tub_number", I), ("temperature", D), ("temperature_fault", I),
        ("epoch_date", TS), ("created_at", TS)),
    "pp_cooking": _schema(
        ("session_id", L), ("unit_id", S), ("sale_order", S), ("sku", S), ("status", S), ("started_at", TS),
        ("closed_at", TS), ("cooking_temp", D), ("chilling_temp", D), ("created_at", TS),
        ("lots", T.ArrayType(_schema(("lot_number", S), ("count", D), ("created_at", TS))))),
    "pp_cooking_lot": _schema(("session_id", L), ("lot_number", S), ("count", D), ("created_at", TS)),
    "pp_cooking_readings": _schema(
        ("session_id", L), ("location_id", S), ("location_name", S), ("temperature", D),
        ("temperature_type", I), ("temperature_fault", I), ("periodic_check_fault", I),
        ("epoch", L), ("epoch_date", TS), ("created_at", TS)),
    "anomalies": _schema(
        ("anomaly_id", L), ("title", S), ("status", S), ("anomaly_type", S), ("anomaly_root_cause", S),
        ("lot_number", S), ("customer_po", S), ("anomaly_severity", S), ("process_stage", S), ("message", S),
        ("sku", S), ("created_at", TS)),
    "suppliers": _schema(("supplier_id", L), ("name", S), ("supplier_category", S), ("commission", D)),
}
SCHEMAS.update(OPTIONAL_SCHEMAS)

# The twelve tables of the plant, in the order reports list them.
PLANT_TABLES: tuple[str, ...] = (
    "grn", "grn_items", "indent", "indent_items", "pp_grading", "pp_grading_readings",
    "pp_packing", "pp_packing_master_readings", "pp_packing_reading", "pp_soaking",
    "pp_soaking_lot", "pp_soaking_readings",
)


def table_path(root: str, name: str) -> str:
    """Location of one table under a data folder: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_jdbc(spark: SparkSession, url: str, table: str, name: str | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 16,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table over JDBC, split into ranges of an integer key.

    With ``name`` the columns are cast to that table's declared schema.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    if name is None:
        return df
    return conform(df, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns from ``df``, cast to their declared types.

    Columns the frame lacks become NULL; extra columns are dropped.
    """
    from pyspark.sql import functions as F

    lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        src = lower.get(field.name.lower())
        col = F.col(f"`{src}`") if src else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy mapping from logical table names to DataFrames.

    Built from a data folder (``Tables.at(spark, root)``) or from frames a caller
    already has (``Tables.of(spark, {...})``). Each table is read at most once
    per instance, so queries that share a table share its scan node.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Tables:
        return cls(spark, root=root)

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        return cls(spark, frames=frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        if name in self._frames:
            return True
        if self.root is None:
            return False
        try:  # Spark looks the path up in whatever storage holds it
            self[name]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def optional(self, name: str) -> DataFrame | None:
        """The table if the plant records it, else None."""
        return self[name] if name in self else None
