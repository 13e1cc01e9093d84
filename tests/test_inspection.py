from __future__ import annotations

from pyspark.sql import functions as F

from sealwright.operators.inspection import approx_heavy_hitters, count_missing
from sealwright.sources.tables import preflight


def test_heavy_values_are_found_among_many_rare_ones(spark):
    n = F.col("id")
    value = F.when(n % 10 == 0, "often").when(n % 10 == 1, None).when(n % 50 == 2, "Often").otherwise(n.cast("string"))
    found = {r["id"]: r["est_rows"] for r in approx_heavy_hitters(spark.range(60_000).select(value.alias("id"))).collect()}
    assert found.keys() == {"often", "Often"}
    assert 6000 <= found["often"] <= 6600 and 1200 <= found["Often"] <= 1320
    assert approx_heavy_hitters(spark.range(0).select(value.alias("id"))).collect() == []


def test_preflight_tells_names_of_different_case_apart(spark):
    spark.range(3).createOrReplaceTempView("preflight_rows")
    found = {r["table_name"]: (r["table_exists"], r["n_rows"], r["n_columns"]) for r in preflight(spark, ["preflight_rows", "PREFLIGHT_ROWS"]).collect()}
    assert found == {"preflight_rows": (True, 3, 1), "PREFLIGHT_ROWS": (False, None, None)}


def test_missing_rows_are_counted_in_one_grouping_of_both_tables(spark):
    source = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2), (None, 2), ("b", None), ("c", 3)], "id string, n int")
    target = spark.createDataFrame([("a", 1), (None, 2), (None, 2), ("b", None), ("d", None), ("d", None)], "id string, n int")
    counts = [count_missing(*tables, ["id", "n"]) for tables in ((source, target), (target, source), (source, source))]
    assert counts[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [c.collect() for c in counts] == [[(3,)], [(2,)], [(0,)]]
