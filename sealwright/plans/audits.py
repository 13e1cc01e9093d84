"""Read-only reports over the source and the stored encrypted target.

These jobs never write: they scan a table once (twice where a global total is needed) and return a
small report or the listed rows.  Grouping always combines partially on every partition first, so a
hot identifier costs one row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright.functions.udfs import fold_identifier
from sealwright.operators import encryption, inspection
from sealwright.plans.common import INSERTS, KEY_CATALOG, SOURCE, SOURCE_COLUMNS, TARGET, table
from sealwright.sources import tables


def classify_legacy_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored target per class: envelope, Base64 fallback, malformed, NULL."""
    return encryption.classify_envelopes(table(spark, folder, TARGET))


def reconcile_source_target(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (id, name, birthdate) whose copy counts differ between source and target."""
    return inspection.reconcile(table(spark, folder, SOURCE), table(spark, folder, TARGET), list(SOURCE_COLUMNS))


def plaintext_exposure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored plaintext ids and reversible Base64 values in the target."""
    return inspection.plaintext_exposure(table(spark, folder, TARGET))


def null_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the target where exactly one of id and encrypted_id is NULL, by kind."""
    return inspection.null_consistency(table(spark, folder, TARGET))


def envelope_shape_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed stored envelopes grouped by (wrapped_bytes, cipher_bytes)."""
    return inspection.envelope_shape_summary(table(spark, folder, TARGET))


def describe_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored row: id, encrypted_id and the envelope fields parsed without keys."""
    described = encryption.describe_envelopes(table(spark, folder, TARGET).select("id", "encrypted_id"))
    return described.select("id", "encrypted_id", "wrapped_bytes", "cipher_bytes", "well_formed")


def iv_reuse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """IVs and wrapped keys shared by two or more distinct stored envelopes."""
    return inspection.iv_reuse_audit(table(spark, folder, TARGET)).select(
        "part", "value", "n_envelopes", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def id_frequency_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k ids carrying the most source rows."""
    return inspection.id_frequency_top_k(table(spark, folder, SOURCE), "id", k)


def estimate_target_size(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted total, largest and over-width envelope lengths for the source's ids."""
    return inspection.estimate_target_size(table(spark, folder, SOURCE))


def target_width_precheck(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming ids whose envelopes would not fit the target's 4,096-character column."""
    return inspection.over_width_ids(table(spark, folder, INSERTS))


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct source ids."""
    return inspection.approx_distinct(table(spark, folder, SOURCE))


def approx_id_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of id byte length (the maximum exact)."""
    return inspection.approx_length_quantiles(table(spark, folder, SOURCE))


def approx_heavy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids carrying at least one percent of source rows."""
    return inspection.approx_heavy_hitters(table(spark, folder, SOURCE))


def source_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows occurring more than once, with copy counts."""
    return inspection.duplicate_rows(table(spark, folder, SOURCE), list(SOURCE_COLUMNS))


def ordered_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole source numbered in byte order of id, then name, then birthdate."""
    numbered = inspection.number_in_order(table(spark, folder, SOURCE), inspection.ascending(SOURCE_COLUMNS))
    return numbered.select("row_no", *SOURCE_COLUMNS)


def top_k_by_id(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The first k source rows by id."""
    return inspection.top_k(table(spark, folder, SOURCE), list(SOURCE_COLUMNS), k, list(SOURCE_COLUMNS))


def top_k_by_envelope(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first k target rows by encrypted_id, without the plaintext id."""
    cols = ["encrypted_id", "name", "birthdate"]
    return inspection.top_k(table(spark, folder, TARGET), cols, k, cols)


def encrypted_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten target rows by encrypted_id, numbered from 1, envelopes shortened to 50 characters."""
    return inspection.preview(table(spark, folder, TARGET))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """encrypted_id, name and birthdate of every target row."""
    return inspection.project_columns(table(spark, folder, TARGET), ["encrypted_id", "name", "birthdate"])


def table_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Existence, row and column counts of the stored source and of a table that is absent.

    The tables of the folder are registered as temporary views, so names resolve as a job's would.
    """
    table(spark, folder, SOURCE).createOrReplaceTempView(SOURCE)
    return tables.preflight(spark, [SOURCE, f"{SOURCE}_missing"])


_TABLES_FOR_TYPE_CHECK = (SOURCE, "orders", "customer", "documents")


def id_column_type_check(spark: SparkSession, folder: str) -> DataFrame:
    """For every column of the given tables: its type and whether it encrypts without a cast.

    Only the schemas are read (Parquet footers); the answer is a small table built from them.
    """
    rows = []
    for name in _TABLES_FOR_TYPE_CHECK:
        for field in table(spark, folder, name).schema.fields:
            rows.append((name, field.name, field.dataType.simpleString(),
                         encryption.identifier_type_problem(field.dataType) is None))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, accepted boolean")


def id_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Folded forms (NFKC, outer white space removed) reached by two or more distinct raw ids.

    Rows are first counted per raw id, so the normalization runs once per distinct value and the hot
    id is one row; the second grouping is over distinct values only.
    """
    per_raw = (
        table(spark, folder, SOURCE)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_raw.withColumn("folded_id", fold_identifier(F.col("id")))
        .groupBy("folded_id")
        .agg(F.count(F.lit(1)).alias("n_forms"), F.sum("n").cast("bigint").alias("n_rows"))
        .filter(F.col("n_forms") >= 2)
    )


def inspect_encrypted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Post-load inspection summary: source and target counts, preview size and NULL envelopes.

    The source is listed in order and the first target rows are previewed, both numbered from 1; the
    highest numbers are the counts of the summary.  No value of either leaves the cluster.
    """
    source = table(spark, folder, SOURCE)
    target = table(spark, folder, TARGET)
    preview = inspection.preview(target)
    counts = target.agg(
        F.count(F.lit(1)).alias("n_target_rows"),
        F.count_if(F.col("encrypted_id").isNull()).alias("n_null_envelopes"),
    )
    listing = inspection.ordered_listing(source, ["id", "name", "birthdate"])
    n_source = listing.agg(F.coalesce(F.max("row_no"), F.lit(0)).alias("n_source_rows"))
    n_preview = preview.agg(F.coalesce(F.max("row_no"), F.lit(0)).alias("n_preview_rows"))
    # Each single-row aggregate enters as a scalar subquery, so no join is planned.
    return counts.select(
        n_source.scalar().alias("n_source_rows"),
        "n_target_rows",
        n_preview.scalar().alias("n_preview_rows"),
        "n_null_envelopes",
    )


def envelope_key_census(spark: SparkSession, folder: str) -> DataFrame:
    """Stored envelopes of the target that each usable local master key opens, and those none opens."""
    return encryption.key_census(table(spark, folder, TARGET), table(spark, folder, KEY_CATALOG))
