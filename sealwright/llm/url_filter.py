"""URL filtering: host and path rules first, then a character language-model ratio learnt from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rules as (verdict, host and path prefix).
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Characters the models tell apart; digits count as 0, all others as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&#%+~:,"
_CLASSES = len(ALPHABET) + 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Scores are calibrated in steps of this size, between -LIMIT and LIMIT steps.
_STEP, _LIMIT = 0.01, 1000


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def with_gram_codes(pages: DataFrame, url_col: str) -> DataFrame:
    """``pages`` with ``codes``: for each character of the address after ``://``, one number for it and the two before it."""
    text = F.coalesce(F.regexp_extract(F.col(url_col), r"(?s)://(.*)$", 1), F.lit(""))
    text = F.translate(text, _UPPER + "123456789", _LOWER + "0" * 9)
    place = F.create_map(*[F.lit(x) for i, c in enumerate(ALPHABET) for x in (c, i + 1)])
    classes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.coalesce(F.try_element_at(place, c), F.lit(0)))
    # Each step reads whole columns, so that an address costs time in proportion to its length.
    pages = pages.withColumn("codes", classes)
    longer = lambda before, c: before * _CLASSES + c
    one = F.slice(F.concat(F.array(F.lit(0)), "codes"), 1, F.size("codes"))
    two = F.slice(F.concat(F.array(F.lit(0), F.lit(0)), "codes"), 1, F.size("codes"))
    return pages.withColumn("codes", F.zip_with(F.zip_with(two, one, longer), "codes", longer))


def _smoothed(counts: DataFrame, context: list[str], lower: Column | float, name: str) -> DataFrame:
    """Witten-Bell smoothing: the share of a character in its context, mixed with the shorter context's."""
    place = Window.partitionBy(*context)
    seen, kinds = F.sum("n").over(place), F.sum((F.col("n") > 0).cast("int")).over(place)
    mixed = (F.col("n") + kinds * lower) / (seen + kinds)
    return counts.withColumn(name, F.when(seen > 0, mixed).otherwise(lower))


def train_ratio(labelled: DataFrame) -> DataFrame:
    """One row, ``ratio``: for every gram code, log P(character | accepted) - log P(character | rejected).

    ``labelled`` has ``codes`` and ``verdict``.  Each class has a Markov model that uses up to two preceding
    characters, as far as it has seen them.  The array has one entry per possible gram, whatever the number
    of URLs, and so has a fixed size.
    """
    grams = labelled.select("verdict", F.explode("codes").alias("code")).groupBy("verdict", "code").agg(F.count("*").alias("seen"))
    size = _CLASSES**3
    classes = labelled.sparkSession.createDataFrame([("allow",), ("block",)], "verdict string")
    grid = classes.select("verdict", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("code"))
    grid = grid.join(grams, ["verdict", "code"], "left").select(
        "verdict", "code", F.coalesce("seen", F.lit(0)).alias("n3"), F.expr(f"code div {_CLASSES}").alias("two"),
        F.expr(f"code div {_CLASSES} % {_CLASSES}").alias("one"), (F.col("code") % _CLASSES).alias("char"),
    )
    singles = grid.groupBy("verdict", "char").agg(F.sum("n3").alias("n"))
    singles = _smoothed(singles, ["verdict"], F.lit(1 / _CLASSES), "p1").drop("n")
    pairs = grid.groupBy("verdict", "one", "char").agg(F.sum("n3").alias("n")).join(singles, ["verdict", "char"])
    pairs = _smoothed(pairs, ["verdict", "one"], F.col("p1"), "p2").drop("n", "p1")
    triples = grid.withColumnRenamed("n3", "n").join(pairs, ["verdict", "one", "char"])
    triples = _smoothed(triples, ["verdict", "two"], F.col("p2"), "p3")
    sign = F.when(F.col("verdict") == "allow", 1).otherwise(-1)
    ratios = triples.groupBy("code").agg(F.sum(sign * F.log("p3")).alias("ratio"))
    return ratios.agg(F.transform(F.sort_array(F.collect_list(F.struct("code", "ratio"))), lambda r: r["ratio"]).alias("ratio"))


def calibrated_threshold(scored: DataFrame) -> DataFrame:
    """One row, ``threshold``: the score from which accepting is most often right, both classes weighing the same.

    ``scored`` has ``score`` and ``verdict``.  Counts are taken by score step, so they have a fixed size.
    """
    step = F.greatest(F.lit(-_LIMIT), F.least(F.lit(_LIMIT), F.floor(F.col("score") / _STEP)))
    good = F.sum((F.col("verdict") == "allow").cast("double"))
    steps = scored.groupBy(step.alias("step")).agg(good.alias("good"), F.sum((F.col("verdict") == "block").cast("double")).alias("bad"))
    whole = Window.partitionBy()
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    share = lambda c, w: F.coalesce(F.sum(c).over(w) / F.greatest(F.sum(c).over(whole), F.lit(1.0)), F.lit(0.0))
    right = share("bad", below) - share("good", below)
    # All thresholds after the step before are as good as the step itself; the one nearest to 0 stands for them.
    after = F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, F.lit(-_LIMIT))
    steps = steps.select(right.alias("right"), F.greatest(after, F.least("step", F.lit(0))).alias("step"))
    best = F.max(F.struct("right", (-F.abs("step")).alias("near"), "step"))["step"]
    return steps.agg(F.coalesce(best * _STEP, F.lit(0.0)).alias("threshold"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    A page that a rule fits has the rule's verdict.  These pages also teach the method: four fifths train a
    character model of accepted and of rejected URLs, one fifth calibrates the threshold.  Every other page
    is allowed if its mean log-likelihood ratio per character reaches the threshold.  Null URLs and URLs
    without ``://`` have an empty host and path and score 0, and so have URLs that end there.  Without any
    page of a class its model knows nothing, and only smoothing speaks.  An empty table gives no rows.
    """
    url = F.col(url_col)
    read = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), url.alias("url"))
    read = with_gram_codes(read, "url")
    read = read.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = read.filter("found is not null").select("codes", "found.verdict", (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held_out"))
    ratio = train_ratio(labelled.filter("not held_out")).scalar()
    total = F.aggregate("codes", F.lit(0.0), lambda s, c: s + F.get(F.col("ratio"), c))
    score = F.when(F.size("codes") > 0, total / F.size("codes")).otherwise(0.0)
    held_out = labelled.filter("held_out").withColumn("ratio", ratio).select("verdict", score.alias("score"))
    threshold = calibrated_threshold(held_out).scalar()
    judged = read.withColumn("ratio", ratio).withColumn("score", score)
    by_method = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_method).alias("verdict"), "score")
