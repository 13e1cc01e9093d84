"""Reading and publishing tables: Parquet folders and catalog tables.

Sinks follow one rule: finish writing the new rows somewhere the readers cannot see, and only then make
them visible.  A refresh stages into a new folder under the table's own storage and then repoints the
table at it with one catalog update, so a stopped or failed run leaves the table either fully old or
fully new, and its column definitions (such as ``VARCHAR(4096)``) never change.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright.sources.scratch import PACKED

IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class TableWriteError(RuntimeError):
    """A write was refused or failed before the target changed."""


def check_identifier(name: str) -> str:
    """Accept plain SQL identifiers only; they are spliced into DDL, so nothing else may pass."""
    if name is None or not IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def qualified(database: str, table: str) -> str:
    return f"{check_identifier(database)}.{check_identifier(table)}"


def quote(name: str) -> str:
    """Backquote a possibly qualified name whose parts are plain identifiers."""
    return ".".join(f"`{check_identifier(part)}`" for part in name.split("."))


# ---------------------------------------------------------------- Parquet folders


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet_folder(df: DataFrame, path: str) -> None:
    """Write a new folder.  Spark's commit protocol publishes files only when the whole job succeeds;
    writing into an existing folder or into any folder the input reads from is refused."""
    norm = _path(path)
    for f in map(_path, df.inputFiles()):
        folder = f.rsplit("/", 1)[0]
        if f.startswith(norm + "/") or norm.startswith(folder + "/") or norm == folder:
            raise TableWriteError("refusing to write into a folder the input reads from")
    df.write.mode("errorifexists").options(**PACKED).parquet(path)


# ---------------------------------------------------------------- catalog tables


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS, optionally rooted at a shared folder."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_exists_exactly(spark: SparkSession, name: str) -> bool:
    """Like ``table_exists``, but the table's own name must match in case too."""
    namespace, _, own = name.rpartition(".")
    return table_exists(spark, name) and any(t.name == own for t in spark.catalog.listTables(namespace or None))


def column_definitions(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """(column, declared type) pairs in table order, with CHAR/VARCHAR widths as declared."""
    described = spark.sql(f"DESCRIBE TABLE {quote(name)}").limit(len(spark.table(name).columns))
    return [(r["col_name"], r["data_type"]) for r in described.collect()]


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog says about a table beyond its columns, such as ``Location`` and ``Provider``."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()}


def table_location(spark: SparkSession, name: str) -> str:
    return table_details(spark, name)["Location"]


def preflight(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Per name: does the table exist, and its row and column counts (NULL counts when absent)."""
    parts = []
    for name in names:
        if table_exists_exactly(spark, name):
            t = spark.table(name)
            parts.append(
                t.agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(True).alias("table_exists"),
                    "n_rows",
                    F.lit(len(t.columns)).alias("n_columns"),
                )
            )
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(False).alias("table_exists"),
                    F.lit(None).cast("bigint").alias("n_rows"),
                    F.lit(None).cast("int").alias("n_columns"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row: table_exists, n_rows, n_columns and the column names in table order, comma-joined."""
    if not table_exists(spark, name):
        return spark.createDataFrame(
            [(False, None, None, None)], "table_exists boolean, n_rows bigint, n_columns int, column_names string"
        )
    t = spark.table(name)
    return t.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(True).alias("table_exists"),
        "n_rows",
        F.lit(len(t.columns)).alias("n_columns"),
        F.lit(",".join(t.columns)).alias("column_names"),
    )


def ensure_table(spark: SparkSession, source: DataFrame, name: str, extra_columns: Mapping[str, str]) -> bool:
    """Create the schema and the table shaped like ``source`` plus ``extra_columns`` if absent.

    Never alters an existing table.  Returns True when the table was created by this call.
    """
    database, _, _table = name.rpartition(".")
    if database:
        create_database(spark, database)
    if table_exists(spark, name):
        return False
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields]
    cols += [f"`{c}` {t}" for c, t in extra_columns.items()]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({', '.join(cols)}) USING parquet")
    return True


def _path(uri: str) -> str:
    """A location without its ``file:`` scheme and with single slashes, for prefix comparisons."""
    path = re.sub(r"^file:", "", uri)
    return "/" + path.lstrip("/").rstrip("/") if uri.startswith("file:") or uri.startswith("/") else uri.rstrip("/")


def _same_storage(df: DataFrame, spark: SparkSession, name: str) -> bool:
    if not table_exists(spark, name):
        return False
    location = _path(table_location(spark, name))
    return any(_path(f).startswith(location + "/") for f in df.inputFiles())


def overwrite_table(df: DataFrame, name: str) -> None:
    """Drop and recreate ``name`` from the DataFrame's schema (the target's definition is replaced).

    Overwriting a table from itself is refused, since the drop would destroy the input.
    """
    spark = df.sparkSession
    if _same_storage(df, spark, name):
        raise TableWriteError("refusing to overwrite a table from itself")
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def within_width(df: DataFrame, column: str, width: int) -> DataFrame:
    """Fail the evaluation when a value of ``column`` is longer than ``width`` characters, spaces included."""
    c = F.col(column)
    too_long = F.raise_error(F.lit(f"a value of {column} exceeds {width} characters"))
    return df.withColumn(column, F.when(F.char_length(c) > width, too_long).otherwise(c))


def _aligned(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    extra = [c for c in df.columns if c not in target_columns]
    if extra:
        raise TableWriteError(f"batch has columns the target lacks: {extra}")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in target_columns])


def append_table(df: DataFrame, name: str) -> None:
    """Append rows matched to the target's columns by name; duplicates and existing rows are kept.

    A batch with a column the target lacks is refused.  The insert is one job, so a failed batch
    publishes nothing.
    """
    spark = df.sparkSession
    target_cols = [c for c, _ in column_definitions(spark, name)]
    _aligned(df, target_cols).write.insertInto(name, overwrite=False)


def _repoint(spark: SparkSession, name: str, location: str) -> None:
    """Move the table to ``location``; by default Spark would turn its CHAR and VARCHAR columns into STRING."""
    setting = "spark.sql.preserveCharVarcharTypeInfo"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{location}'")
    finally:
        spark.conf.set(setting, before)


def refresh_table(
    df: DataFrame,
    name: str,
    before_switch: Callable[[], None] | None = None,
) -> str:
    """Replace every row of ``name`` and keep its column definitions.

    The new rows are first written into a staging table created ``LIKE`` the target, inside a new
    folder under the target's storage; an oversize value for a declared CHAR/VARCHAR width, trailing
    spaces included, fails that write while the target is untouched.  A partitioned target is refused.  Then the target is repointed at the staged
    folder in one catalog update.  The previous folder is left in place for the operator's retention
    policy, so the new rows may be computed from the table's own.  Returns the new location.
    """
    spark = df.sparkSession
    target_cols = [c for c, _ in column_definitions(spark, name)]
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise TableWriteError("refusing to refresh a partitioned table: its partitions keep their own locations")
    aligned = _aligned(df, target_cols)
    for column, declared in column_definitions(spark, name):
        if width := re.fullmatch(r"(?:var)?char\((\d+)\)", declared):
            aligned = within_width(aligned, column, int(width[1]))
    database = name.rpartition(".")[0]
    staging = f"{database + '.' if database else ''}sealwright_staging_{uuid.uuid4().hex}"
    details = table_details(spark, name)
    location = details["Location"].rstrip("/")
    new_location = f"{location.rsplit('/', 1)[0]}/{location.rsplit('/', 1)[1]}__gen_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {quote(staging)} LIKE {quote(name)} LOCATION '{new_location}'")
    try:
        if details["Provider"].lower() == "parquet" and "compression=" not in details.get("Storage Properties", ""):
            packed = ", ".join(f"'{k}' = '{v}'" for k, v in PACKED.items())
            spark.sql(f"ALTER TABLE {quote(staging)} SET SERDEPROPERTIES ({packed})")
        aligned.write.insertInto(staging, overwrite=True)
        if before_switch is not None:
            before_switch()
        _repoint(spark, name, new_location)
        spark.catalog.refreshTable(name)
    finally:
        # The staging table was created with a LOCATION, so it is external: dropping it removes only the
        # catalog entry, and the folder (which now backs the target) stays.
        spark.sql(f"DROP TABLE IF EXISTS {quote(staging)}")
    return new_location
