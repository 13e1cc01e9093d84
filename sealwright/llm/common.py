"""Small helpers shared by the corpus operators: reading tables, cutting lineage, distributed numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealwright.sources.scratch import ensure_checkpoint_dir

#: The characters that separate words: space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that a lost executor costs no rework."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_rank(df: DataFrame, keys: list[str], id_col: str, buckets: Column | int, name: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps.

    Rows are numbered inside hash buckets of ``id_col`` and shifted by the sizes of the buckets before, so
    that no task holds all rows of a key.  ``buckets`` may depend on the row's key, but not on the row.
    ``df`` is read twice: pass a table or a checkpoint.  Null keys form a key of their own.
    """
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(buckets) if isinstance(buckets, int) else buckets)
    dealt = df.withColumn("_bucket", bucket)
    place = Window.partitionBy(*keys).orderBy("_bucket")
    before = F.coalesce(F.sum("_n").over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n")).withColumn("_before", before)
    offsets = offsets.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_bucket").alias("_b"), "_before")
    inside = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(id_col)) - 1
    same = F.col("_bucket") == F.col("_b")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return (
        dealt.withColumn("_inside", inside).join(offsets, same)
        .withColumn(name, (F.col("_inside") + F.col("_before")).cast("long"))
        .drop("_bucket", "_b", "_before", "_inside", *[f"_key_{k}" for k in keys])
    )
