"""How far columns in clear single out customers, and how to coarsen them until they do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.sources import scratch

#: Periods longer than a day, from the finest to the coarsest, with the first day of a date's period.
PERIODS = {
    "month": "trunc(birthdate, 'month')",
    "year": "trunc(birthdate, 'year')",
    "decade": "make_date(year(birthdate) - pmod(year(birthdate), 10), 1, 1)",
}


def anonymity_profile(df: DataFrame, column_sets: Sequence[Sequence[str]], id_column: str = "id") -> DataFrame:
    """For each set of columns, how many groups of equal values hold k distinct ids: ``column_set, k, n_groups, n_rows``.

    NULL equals NULL and text is compared byte for byte.  ``k`` counts non-NULL ids, so it may be 0; ``k = 1`` singles
    out one customer.  ``n_rows`` counts all rows of these groups, and adds up to the table for each set.

    The table is read once.  The first grouping includes the id, so that a value with very many ids is spread over
    tasks; what follows combines partial counts.
    """
    columns = list(dict.fromkeys(c for s in column_sets for c in s))
    per_id = df.groupingSets([[*s, id_column] for s in column_sets], *columns, id_column).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id(*columns, id_column).alias("gid")
    )
    groups = per_id.groupBy("gid", *columns).agg(F.count(id_column).alias("k"), F.sum("n").alias("n"))
    # A grouping id has a bit for each column that is not in the set, the first column's highest; the id's own is 0.
    ids = {sum(2 ** (len(columns) - i) for i, c in enumerate(columns) if c not in s): ",".join(s) for s in column_sets}
    names = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])
    counted = groups.groupBy("gid", "k").agg(F.count(F.lit(1)).alias("n_groups"), F.sum("n").alias("n_rows"))
    return counted.select(F.element_at(names, F.col("gid").cast("int")).alias("column_set"), "k", "n_groups", "n_rows")


def generalized_birthdates(df: DataFrame, least: int = 5, id_column: str = "id") -> DataFrame:
    """``df`` with ``level, period_start`` in place of ``birthdate``, no finer than ``least`` customers allow.

    Dates with that many distinct non-NULL ids keep level 'day'.  Only the rows left over are grouped by month
    under the same rule, then by year and by decade.  Both columns are NULL for rows left after that and without a
    birthdate.

    What is joined has one row for each date or period, whatever the number of rows of ``df``.  It is stored first, so
    that Spark knows how small it is and need not shuffle ``df``.
    """
    scratch.ensure_checkpoint_dir(df.sparkSession)
    dated = df.filter("birthdate is not null").select("birthdate", F.col(id_column).alias("id"))
    days = scratch.stored(dated.groupBy("birthdate").agg(F.count_distinct("id").alias("k")), "dates")
    left = dated.join(days.filter(F.col("k") < least), "birthdate", "left_semi").distinct().checkpoint()
    chosen = F.when(F.col("k") >= least, F.struct(F.lit("day").alias("level"), F.col("birthdate").alias("period_start")))
    for level, start in PERIODS.items():
        found = left.withColumn("start", F.expr(start)).groupBy("start").agg(F.count_distinct("id").alias("k")).filter(F.col("k") >= least)
        found = found.select(F.col("start").alias(f"_{level}")).checkpoint()
        period = F.expr(start) == F.col(f"_{level}")
        left = left.join(found, period, "left_anti")
        days = days.join(found, period, "left")
        chosen = F.coalesce(chosen, F.when(F.col(f"_{level}").isNotNull(), F.struct(F.lit(level).alias("level"), F.col(f"_{level}").alias("period_start"))))
    levels = scratch.stored(days.select(F.col("birthdate").alias("_birthdate"), chosen.alias("_chosen")), "levels")
    others = [c for c in df.columns if c != "birthdate"]
    return df.join(levels, F.col("birthdate") == F.col("_birthdate"), "left").select(*others, "_chosen.level", "_chosen.period_start")
