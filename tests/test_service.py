"""Outside key services: sealing and opening through one, and deleting by ids that exist as ciphertext only."""

from __future__ import annotations

import base64
import os

import pytest
from pyspark.sql import functions as F

from sealwright import keys
from sealwright.operators import encryption, retention
from sealwright.plans import loads

NAMES = ("user_order", "user_order_archive", "key_service", "master_keys")


@pytest.fixture(scope="module", params=["small", "odd"])
def tables_of(request, spark):
    folder = request.getfixturevalue(request.param)
    return {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in NAMES} | {"folder": folder}


class Counting:
    """A made-up service that notes how many keys each request asks for, in a folder shared with the test."""

    def __init__(self, folder):
        self.folder = folder

    def issue(self, key_id, count):
        with open(os.path.join(self.folder, str(os.getpid())), "a") as f:
            f.write(f"{count}\n")
        return [(os.urandom(32), b"wrapped")] * count


def test_null_ids_ask_for_no_key_and_requests_are_batched(spark, tmp_path):
    folder = str(tmp_path)
    df = spark.range(0, 5000, 1, 2).select(F.when(F.col("id") % 5 != 0, F.col("id").cast("string")).alias("id"))
    encryption.encrypt_column_external(df, lambda: Counting(folder), "some-key").write.format("noop").mode("overwrite").save()
    asked = [int(n) for f in os.listdir(folder) for n in open(os.path.join(folder, f)).read().split()]
    assert sum(asked) == 4000 and len(asked) <= 4


def test_an_outage_leaves_the_archive_alone(spark, tables_of):
    archive = f"{loads.fresh_database(spark)}.user_order_archive"
    tables_of["user_order_archive"].write.saveAsTable(archive)
    n = spark.table(archive).count()

    class Down:
        def unwrap(self, wrapped):
            raise ConnectionError("made up for the test")

    with pytest.raises(Exception, match="made up for the test"):
        retention.purge_former(archive, tables_of["user_order"], Down)
    assert spark.table(archive).count() == n
