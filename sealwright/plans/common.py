"""Shared plumbing for the ready-made jobs: reading a folder of tables and choosing master keys.

Every job takes the folder holding its Parquet tables as an argument, so the same code runs on a test
folder or on shared storage of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright import keys

SOURCE = "user_order"
TARGET = "user_order_encrypted"
INSERTS = "user_order_inserts"
KEY_CATALOG = "master_keys"
CONNECTIONS = "db_connections"
JOB_REQUESTS = "job_requests"
ARCHIVE = "user_order_archive"
CONNECTED_ROWS = "connection_rows"
KEY_SERVICE = "key_service"

SOURCE_COLUMNS = ("id", "name", "birthdate")
TARGET_COLUMNS = ("id", "name", "birthdate", "encrypted_id")
INSERT_COLUMNS = ("insert_id", "batch_id", "id", "name", "birthdate", "inserted_at", "received_at")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, read from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def usable_key_ids(master_keys: DataFrame, n: int = 1) -> list[str]:
    """The n smallest key_ids of keys that can encrypt locally (a lookup in the small key catalogue)."""
    rows = (
        master_keys.filter(keys.is_usable(F.col("key_state"), F.col("key_material")))
        .select("key_id")
        .orderBy("key_id")
        .limit(n)
        .collect()
    )
    found = [r["key_id"] for r in rows]
    if len(found) < n:
        raise keys.KeyUnavailableError("", f"the key catalogue has fewer than {n} usable keys")
    return found
