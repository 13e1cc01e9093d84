"""Inspection and audit operators over source and encrypted tables.

Orderings compare text by UTF-8 bytes (Spark's binary string order), with NULLs last and explicit
tie-breakers.  Whole-table numbering uses a range-partitioned sort and per-partition offsets, never a
single-partition window; top-k uses Spark's per-partition take-ordered plan.  Counting reports are
global aggregations that combine partially on every partition before one tiny merge.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealwright.functions import envelope as env
from sealwright.operators.encryption import parse_envelope
from sealwright.sources.scratch import ensure_checkpoint_dir


def ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending byte order with NULLs last, one sort key per column."""
    return [F.col(c).asc_nulls_last() for c in columns]


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly these columns in this order; an unknown name raises instead of returning nothing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[F.col(c) for c in columns])


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Number every row 1..N in ``order`` without funnelling the table through one task.

    The table is range-partitioned and sorted, the sorted result is checkpointed (so both uses below
    see the same partitions even after a lost executor), each row gets its position inside its
    partition, and a running sum over the per-partition sizes (one row per partition) gives the offsets,
    which are broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("__sw_part", F.spark_partition_id())
        .withColumn("__sw_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id holds the partition index in the upper 31 bits, the position below.
    position = F.col("__sw_mono") - F.shiftleft(F.col("__sw_part").cast("bigint"), 33)
    sizes = tagged.groupBy("__sw_part").agg(F.count(F.lit(1)).alias("__sw_n"))
    offsets = sizes.select(
        "__sw_part",
        F.coalesce(
            F.sum("__sw_n").over(Window.orderBy("__sw_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__sw_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "__sw_part").withColumn(
        name, (F.col("__sw_offset") + position + 1).cast("bigint")
    )
    return numbered.drop("__sw_part", "__sw_mono", "__sw_offset")


def ordered_listing(df: DataFrame, order_by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The whole table numbered in byte order of ``order_by`` (NULLs last), as row_no then the columns."""
    cols = list(columns) if columns is not None else df.columns
    numbered = number_in_order(df.select(*cols), ascending(order_by))
    return numbered.select("row_no", *cols)


def top_k(df: DataFrame, order_by: Sequence[str], k: int, columns: Sequence[str] | None = None) -> DataFrame:
    """The first k rows in byte order of ``order_by`` (NULLs last), numbered 1..k.

    ``orderBy().limit(k)`` plans as a per-partition take-ordered followed by a k-row merge, so only
    k rows per partition ever move; the numbering window then runs over at most k rows.
    """
    cols = list(columns) if columns is not None else df.columns
    first = df.select(*cols).orderBy(*ascending(order_by)).limit(k)
    return first.select(
        F.row_number().over(Window.orderBy(*ascending(order_by))).cast("bigint").alias("row_no"), *cols
    )


def shorten(value: Column, width: int) -> Column:
    """The first ``width`` characters plus '...' when longer; NULL stays NULL."""
    return F.when(F.char_length(value) > width, F.concat(F.substring(value, 1, width), F.lit("..."))).otherwise(value)


def preview(
    df: DataFrame,
    column: str = "encrypted_id",
    tie_breakers: Sequence[str] = ("name", "birthdate"),
    k: int = 10,
    width: int = 50,
) -> DataFrame:
    """The first k rows by ``column`` (then tie-breakers), numbered from 1, the value shortened to width."""
    first = top_k(df, [column, *tie_breakers], k, [column, *tie_breakers])
    return first.select("row_no", shorten(F.col(column), width).alias("shown"), *tie_breakers)


def null_consistency(df: DataFrame, id_column: str = "id", column: str = "encrypted_id") -> DataFrame:
    """Two rows: ids without an envelope and envelopes without an id, with their counts."""
    i, e = F.col(id_column), F.col(column)
    counts = df.agg(
        F.count_if(i.isNotNull() & e.isNull()).alias("a"),
        F.count_if(i.isNull() & e.isNotNull()).alias("b"),
    )
    return counts.selectExpr("stack(2, 'id_without_envelope', a, 'envelope_without_id', b) as (kind, n_rows)")


def plaintext_exposure(df: DataFrame, id_column: str = "id", column: str = "encrypted_id") -> DataFrame:
    """One row: all rows, rows still storing plaintext ids, rows whose value is reversible Base64 of the id."""
    i, e = F.col(id_column), F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(i.isNotNull()).alias("n_plaintext_ids"),
        F.count_if(i.isNotNull() & e.isNotNull() & (e == env.base64_of_text(i))).alias("n_reversible"),
    )


def envelope_shape_summary(df: DataFrame, id_column: str = "id", column: str = "encrypted_id") -> DataFrame:
    """Well-formed envelopes grouped by (wrapped_bytes, cipher_bytes), with rows whose length disagrees with the id."""
    decoded, w, ok = parse_envelope(F.col(column))
    shaped = df.filter(ok).select(
        w.alias("wrapped_bytes"),
        env.cipher_length(decoded, w).alias("cipher_bytes"),
        F.col(id_column).alias("__sw_id"),
    )
    return shaped.groupBy("wrapped_bytes", "cipher_bytes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(
            F.col("__sw_id").isNull()
            | (env.cipher_bytes_for(F.octet_length(env.utf8_bytes(F.col("__sw_id")))) != F.col("cipher_bytes"))
        ).alias("n_length_mismatch"),
    )


def iv_reuse_audit(df: DataFrame, column: str = "encrypted_id") -> DataFrame:
    """IVs or wrapped keys that occur in two or more distinct well-formed envelopes.

    Rows are first collapsed to distinct envelopes with their row counts (partial aggregation on every
    partition), so repeated rows of one envelope never count as reuse and the second grouping sees each
    envelope once.
    """
    decoded, w, ok = parse_envelope(F.col(column))
    per_envelope = (
        df.filter(ok)
        .groupBy(F.col(column).alias("__sw_env"))
        .agg(F.count(F.lit(1)).alias("__sw_rows"))
    )
    d = env.strict_base64_decode(F.col("__sw_env"))
    wl = env.wrapped_length(d)
    parts = per_envelope.select(
        "__sw_rows",
        F.lower(F.hex(env.iv_part(d, wl))).alias("iv"),
        F.lower(F.hex(env.wrapped_key_part(d, wl))).alias("wrapped_key"),
    )
    long = parts.selectExpr("__sw_rows", "stack(2, 'iv', iv, 'wrapped_key', wrapped_key) as (part, value)")
    return (
        long.groupBy("part", "value")
        .agg(F.count(F.lit(1)).alias("n_envelopes"), F.sum("__sw_rows").alias("n_rows"))
        .filter(F.col("n_envelopes") >= 2)
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str], count_name: str = "n_copies") -> DataFrame:
    """Distinct rows occurring at least twice, NULL equal to NULL, with their copy counts."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) >= 2)
    )


def reconcile(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Multiset difference of two tables on ``columns``: distinct rows whose copy counts differ.

    Both sides are pre-aggregated to (row, count) before the full outer join, and the join is
    null-safe so NULL matches NULL.
    """
    s = source.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_source"))
    t = target.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_target"))
    # Union the two pre-aggregated sides and sum, which is a null-safe full outer join on all columns.
    both = s.select(*columns, "n_source", F.lit(0).cast("bigint").alias("n_target")).unionByName(
        t.select(*columns, F.lit(0).cast("bigint").alias("n_source"), "n_target")
    )
    return (
        both.groupBy(*columns)
        .agg(F.sum("n_source").alias("n_source"), F.sum("n_target").alias("n_target"))
        .filter(F.col("n_source") != F.col("n_target"))
    )


def count_missing(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, ``n_missing``: the rows of ``source`` that ``target`` lacks, as multisets on ``columns``; NULL equals NULL.

    Source rows count 1 and target rows -1 in one grouping of both tables, so each row is shuffled and grouped once.
    """
    both = source.select(*columns, F.lit(1).alias("__sw_n")).unionByName(target.select(*columns, F.lit(-1).alias("__sw_n")))
    surplus = both.groupBy(*columns).agg(F.sum("__sw_n").alias("__sw_n")).filter("__sw_n > 0")
    return surplus.agg(F.coalesce(F.sum("__sw_n"), F.lit(0)).alias("n_missing"))


def id_frequency_top_k(df: DataFrame, column: str = "id", k: int = 10) -> DataFrame:
    """The k most frequent non-NULL values, ties by byte order, with their UTF-8 byte length.

    Counting combines partially on every partition, so a hot value never lands whole in one task.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col(column).asc()]
    first = counts.orderBy(*order).limit(k)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        column,
        "n_rows",
        F.octet_length(F.col(column)).alias("id_bytes"),
    )


def envelope_chars(column: Column, wrapped_bytes: int = env.LOCAL_WRAPPED_KEY_BYTES) -> Column:
    """Predicted envelope characters for a text column; NULL for NULL."""
    return env.envelope_chars_for(F.octet_length(column), F.lit(wrapped_bytes))


def estimate_target_size(
    df: DataFrame, column: str = "id", wrapped_bytes: int = env.LOCAL_WRAPPED_KEY_BYTES, width: int = env.TARGET_WIDTH
) -> DataFrame:
    """Predicted size of the encrypted column: total, largest and over-width envelopes."""
    chars = envelope_chars(F.col(column), wrapped_bytes)
    return df.select(F.col(column).isNull().alias("n"), chars.alias("c")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("n")).alias("n_null_ids"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("envelope_chars_total"),
        F.max("c").cast("int").alias("max_envelope_chars"),
        F.count_if(F.col("c") > width).alias("n_over_width"),
    )


def over_width_ids(
    df: DataFrame, column: str = "id", wrapped_bytes: int = env.LOCAL_WRAPPED_KEY_BYTES, width: int = env.TARGET_WIDTH
) -> DataFrame:
    """Distinct values whose envelopes would not fit ``width`` characters, with their row counts."""
    chars = envelope_chars(F.col(column), wrapped_bytes)
    return (
        df.filter(chars > width)
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            column,
            F.octet_length(F.col(column)).alias("id_bytes"),
            envelope_chars(F.col(column), wrapped_bytes).cast("int").alias("envelope_chars"),
            "n_rows",
        )
    )


def approx_distinct(df: DataFrame, column: str = "id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values (mergeable sketches, one pass)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("n_distinct_ids"))


def approx_length_quantiles(
    df: DataFrame, column: str = "id", quantiles: Sequence[float] = (0.5, 0.9, 0.99, 1.0), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of UTF-8 byte length (Greenwald-Khanna sketches merged across partitions).

    The maximum is exact: it is taken with ``max`` rather than the sketch.
    """
    lengths = df.filter(F.col(column).isNotNull()).select(F.octet_length(column).alias("n"))
    qs = list(quantiles)
    summary = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("p"), F.max("n").alias("mx"))
    rows = summary.select(F.posexplode(F.col("p")).alias("i", "v"), "mx")
    quant = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1)
    return rows.select(
        quant.alias("quantile"),
        F.when(quant >= 1.0, F.col("mx")).otherwise(F.col("v")).cast("int").alias("id_bytes"),
    )


def approx_heavy_hitters(df: DataFrame, column: str = "id", fraction: float = 0.01) -> DataFrame:
    """Values carrying at least ``fraction`` of all rows, with estimated counts, in one pass over the table.

    A frequent-items sketch of bounded size per partition replaces a shuffle of every distinct value.  It
    tracks 100 / ``fraction`` values, so that an estimate is at most 3% of the threshold above the true count and never
    below it: no value over the threshold is missed.  NULLs count as rows, but are not reported.
    """
    most = math.ceil(2 / fraction)
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(50 * most))
    found = df.agg(F.count(F.lit(1)).alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.filter(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * fraction)).select(
        F.col("item").alias(column), F.col("count").cast("double").alias("est_rows")
    )
