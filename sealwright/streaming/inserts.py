"""Structured Streaming versions of the incremental loads.

Each micro-batch is handled by ``foreachBatch`` as an ordinary batch DataFrame, so the same operators
run as in the batch jobs.  Exactly-once output comes from two things together: the stream's checkpoint
(source offsets, committed after the batch function returns) and outputs that are idempotent per
micro-batch.  Every output folder is partitioned by the micro-batch id and each batch overwrites only
its own partition, so a micro-batch replayed after a crash replaces what its first attempt wrote.

Duplicate deliveries of an insert_id are dropped against what earlier micro-batches wrote for the same
insertion dates (a join on ``insert_id`` that reads only those partitions), and inside a micro-batch by keeping
the copy with the earliest received_at.  Unlike a watermark-bounded dedupe state, this stays exact for
redeliveries that arrive days late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealwright import keys
from sealwright.operators import encryption
from sealwright.plans.inserts import INSERTED_ON, first_deliveries, fits_target, on_dates_of, with_date
from sealwright.sources.scratch import ensure_checkpoint_dir

MICRO_BATCH = "micro_batch"

DEDUPED_SCHEMA = (
    "insert_id bigint, batch_id bigint, id string, name string, birthdate date, "
    "inserted_at timestamp, received_at timestamp, micro_batch bigint, inserted_on date"
)
ENCRYPTED_SCHEMA = "insert_id bigint, id string, name string, birthdate date, encrypted_id string, micro_batch bigint, inserted_on date"
QUARANTINE_SCHEMA = "insert_id bigint, batch_id bigint, id string, name string, birthdate date, micro_batch bigint, inserted_on date"
CLAIMS_SCHEMA = "insert_id bigint, batch_id bigint, micro_batch bigint, inserted_on date"
COUNTS_SCHEMA = (
    "batch_id bigint, n_received bigint, n_new bigint, n_null_ids bigint, n_quarantined bigint, "
    "n_appended bigint, micro_batch bigint"
)


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``, one file or a folder of files, with its declared schema.

    ``files_per_batch`` bounds a micro-batch; without it, one takes all files that have arrived.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    # A pattern, here of one name, lets the same stream read a single file or a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(pattern)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``micro_batch=batch_id``, replacing an earlier attempt."""
    (
        df.withColumn(MICRO_BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MICRO_BATCH, *[c for c in df.columns if c == INSERTED_ON])
        .parquet(path)
    )


def written_before(spark: SparkSession, path: str, schema: str, batch_id: int, batch: DataFrame) -> DataFrame:
    """insert_ids that micro-batches before ``batch_id`` wrote for the insertion dates in ``batch``."""
    earlier = spark.read.schema(schema).parquet(path).filter(F.col(MICRO_BATCH) < batch_id)
    return on_dates_of(earlier, batch).select("insert_id")


def _prepare(spark: SparkSession, path: str, schema: str) -> None:
    empty = spark.createDataFrame([], schema)
    empty.write.mode("ignore").partitionBy(MICRO_BATCH, *[c for c in empty.columns if c == INSERTED_ON]).parquet(path)


def new_first_deliveries(batch: DataFrame, held: DataFrame) -> DataFrame:
    return first_deliveries(batch).join(held, "insert_id", "left_anti")


def dedupe_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = with_date(batch)
        held = written_before(batch.sparkSession, output, DEDUPED_SCHEMA, batch_id, batch)
        write_batch_partition(new_first_deliveries(batch, held), output, batch_id)

    return write


def start_dedupe(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each insert_id once, at its first delivery, into the Parquet folder ``output``."""
    _prepare(stream.sparkSession, output, DEDUPED_SCHEMA)
    writer = stream.writeStream.foreachBatch(dedupe_writer(output)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def new_claims(batch: DataFrame, claims: DataFrame) -> DataFrame:
    """The first deliveries in ``batch`` whose insert is new, or now seen in a smaller arrival batch than before.

    ``batch_id`` is the insert's smallest one in ``batch``, and ``claimed`` the one it counted for so far, or NULL.
    """
    smallest = F.min("batch_id").over(Window.partitionBy("insert_id"))
    known = claims.groupBy("insert_id").agg(F.min("batch_id").alias("claimed"))
    judged = first_deliveries(batch.withColumn("batch_id", smallest)).join(known, "insert_id", "left")
    return judged.filter(F.col("claimed").isNull() | (F.col("batch_id") < F.col("claimed")))


def count_changes(batch: DataFrame, claims: DataFrame) -> DataFrame:
    """What a micro-batch changes in the counts of arrival batches.

    An insert counts for the smallest arrival batch it occurs in.  If that turns up late, the insert moves there, so
    the counts of the batch it was in before go down.
    """
    received = batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_received"))
    moves = F.array(F.struct("batch_id", F.lit(1).alias("step")), F.struct(F.col("claimed").alias("batch_id"), F.lit(-1).alias("step")))
    moved = claims.select("id", F.explode(moves).alias("m")).filter("m.batch_id is not null").select("id", "m.*")
    new = moved.groupBy("batch_id").agg(
        F.sum("step").alias("n_new"),
        F.sum(F.when(F.col("id").isNull(), F.col("step")).otherwise(0)).alias("n_null_ids"),
        F.sum(F.when(fits_target(), 0).otherwise(F.col("step"))).alias("n_quarantined"),
    )
    both = received.unionByName(new, allowMissingColumns=True).groupBy("batch_id")
    summed = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_received", "n_new", "n_null_ids", "n_quarantined")])
    return summed.withColumn("n_appended", F.col("n_new") - F.col("n_quarantined"))


def encrypt_writer(
    master_keys: DataFrame, key_reference: str, paths: dict[str, str]
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, with_date(batch)
        earlier = spark.read.schema(CLAIMS_SCHEMA).parquet(paths["claims"]).filter(F.col(MICRO_BATCH) < batch_id)
        # Checkpointed because four outputs read it: the join runs once, before any output of this
        # micro-batch changes, and a lost executor cannot change what the later writes see.
        ensure_checkpoint_dir(spark)
        claims = new_claims(batch, on_dates_of(earlier, batch)).checkpoint(eager=True)
        fresh = claims.filter("claimed is null")
        write_batch_partition(
            fresh.filter(~fits_target()).select("insert_id", "batch_id", "id", "name", "birthdate", INSERTED_ON),
            paths["quarantine"],
            batch_id,
        )
        sealed = encryption.encrypt_column(fresh.filter(fits_target()), master_keys, key_reference)
        write_batch_partition(
            sealed.select("insert_id", "id", "name", "birthdate", "encrypted_id", INSERTED_ON), paths["target"], batch_id
        )
        write_batch_partition(count_changes(batch, claims), paths["counts"], batch_id)
        write_batch_partition(claims.select("insert_id", "batch_id", INSERTED_ON), paths["claims"], batch_id)

    return write


def start_encrypt(
    stream: DataFrame,
    master_keys: DataFrame,
    key_reference: str,
    state: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Encrypt the insert stream into ``state``/target, quarantine oversize ids and record batch counts.

    An unusable key fails here, before the stream starts.
    """
    keys.check_key(master_keys, key_reference)
    spark = stream.sparkSession
    schemas = {"target": ENCRYPTED_SCHEMA, "quarantine": QUARANTINE_SCHEMA, "counts": COUNTS_SCHEMA, "claims": CLAIMS_SCHEMA}
    paths = {name: f"{state}/{name}" for name in schemas}
    for name, schema in schemas.items():
        _prepare(spark, paths[name], schema)
    writer = stream.writeStream.foreachBatch(
        encrypt_writer(master_keys, key_reference, paths)
    ).option("checkpointLocation", f"{state}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def batch_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Final per-arrival-batch counts: the per-micro-batch records summed by batch_id."""
    recorded = spark.read.schema(COUNTS_SCHEMA).parquet(counts)
    return recorded.groupBy("batch_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_received", "n_new", "n_null_ids", "n_quarantined", "n_appended")]
    )


def events_writer(
    master_keys: DataFrame, key_reference: str, output: str
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        sealed = encryption.encrypt_column(batch, master_keys, key_reference, column="user_id", output="encrypted_user_id")
        write_batch_partition(sealed, output, batch_id)

    return write


def start_encrypt_events(
    stream: DataFrame, master_keys: DataFrame, key_reference: str, state: str, available_now: bool = True
) -> StreamingQuery:
    """Append every event with an envelope of its user_id's decimal text; every row kept."""
    keys.check_key(master_keys, key_reference)
    writer = stream.writeStream.foreachBatch(
        events_writer(master_keys, key_reference, f"{state}/events")
    ).option("checkpointLocation", f"{state}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
