"""Command-line entry of the encryption load of one database table.

    python -m sealwright.plans.job --catalogues <folder> --job-name J --kms-key-id K \
        --connection-name C --temp-dir T --db-schema S --db-table TBL

The six job arguments are checked with the same rules as ``validate_job_requests`` (present, plain identifiers whose
target name fits, a known and enabled key, a known connection) before any data is read.  ``<folder>`` holds the
catalogues of keys and connections.  The job reads S.TBL through connection C, stages its encrypted rows under T and
replaces the rows of S.TBL_encrypted, which keeps its column definitions (and is created when absent).  The
connection's password comes from the session's Hadoop credential store.  The three row counts are printed; any failed
phase exits with status 1 and leaves the target as it was.  Values and key material are never printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sealwright.plans import databases, requests
from sealwright.plans.common import CONNECTIONS, KEY_CATALOG, table
from sealwright.sources.connections import configured_secret

ARGUMENTS = requests.JOB_ARGUMENTS


def check_arguments(master_keys: DataFrame, connections: DataFrame, args: dict[str, str | None]) -> str | None:
    """The first failed check for one set of job arguments, or None when the job may run."""
    request = master_keys.sparkSession.createDataFrame(
        [(0, *[args.get(a) for a in ARGUMENTS])],
        "request_id bigint, " + ", ".join(f"{a} string" for a in ARGUMENTS),
    )
    return requests.validate_requests(request, master_keys, connections).first()["reason"]


def run(spark: SparkSession, master_keys: DataFrame, connections: DataFrame, args: dict[str, str | None], secrets: Callable[[str], str]) -> int:
    """Check the arguments and run the load; returns the exit status."""
    reason = check_arguments(master_keys, connections, args)
    if reason is not None:
        print(f"job arguments rejected: {reason}", file=sys.stderr)
        return 1
    job = spark.createDataFrame([tuple(args[a] for a in ARGUMENTS)], ", ".join(f"{a} string" for a in ARGUMENTS))
    row = databases.run_jobs(job, master_keys, connections, secrets).first()
    if not row["loaded"]:
        print(f"load failed, target unchanged: {row['reason']}", file=sys.stderr)
        return 1
    print(f"n_source={row['n_source']} n_encrypted={row['n_encrypted']} n_target={row['n_target']}")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Envelope-encrypt a database table's id column into <table>_encrypted.")
    parser.add_argument("--catalogues", required=True, help=f"folder holding {KEY_CATALOG}.parquet and {CONNECTIONS}.parquet")
    for a in ARGUMENTS:
        parser.add_argument("--" + a.replace("_", "-"), dest=a, required=True)
    ns = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    catalogues = [table(spark, ns.catalogues, name) for name in (KEY_CATALOG, CONNECTIONS)]
    return run(spark, *catalogues, {a: getattr(ns, a) for a in ARGUMENTS}, configured_secret(spark))


if __name__ == "__main__":
    sys.exit(main())
