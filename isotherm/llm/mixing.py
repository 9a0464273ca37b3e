"""Mixing sources to target weights by entropy balancing.

Documents get rates (expected copies) as close as possible to one copy each, in the
sense of relative entropy over words, such that every source supplies its target
number of words.  The optimum tilts rates exponentially, ``exp(multiplier)`` up to
a highest rate, and its convex dual is solved by Newton steps: every step sums
words, gradient and curvature over all documents of a source, and moves the source's
multiplier.  Rates then become whole copies, and one document per small group of a
source takes the words that rounding has left over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.operators.positions import with_position
from isotherm.session import shared_dir

MOST_COPIES = 3
#: Documents per rounding group (about); a group is what one task holds at a time.
GROUP_ROWS = 1000


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Words wanted of each source: ``source``, ``documents``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code-point order, null
    last, weigh 1, 2, 3, 1, ... and share the words of all documents by weight.  None is
    asked for more than ``most`` times its words; the rest of its share goes to the
    others, again by weight.  Only sums over all sources reach the driver.
    """
    totals = (sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
              .withColumn("last", F.col("source").isNull()))
    ranked = with_position(totals, ["last", "source"]).select(
        "source", "documents", "source_size", (F.col("position") % 3 + 1).alias("weight")).checkpoint()
    limit = F.col("source_size") * most
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:
        at_limit = limit <= F.lit(per_weight) * F.col("weight")
        taken, weight = ranked.agg(F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)),
                                   F.sum(F.when(~at_limit, F.col("weight")))).first()
        level = (words - taken) / weight if weight else per_weight
        if level <= per_weight:
            break
        per_weight = level
    return ranked.withColumn("target", F.least(limit.cast("double"), F.lit(per_weight) * F.col("weight")))


def balanced_rates(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES,
                   tolerance: float = 1e-9, max_steps: int = 60) -> DataFrame:
    """Expected copies of the documents of each source: ``targets`` with ``rate``.

    ``sizes`` has ``source`` and ``size``; documents of one size and source share a rate, so
    they are counted once and every Newton step runs over those counts.
    """
    same = F.col("source").eqNullSafe(F.col("wanted"))
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    state = targets.withColumn("multiplier", F.lit(0.0)).checkpoint()
    for _ in range(max_steps):
        rate = F.least(F.exp("multiplier"), F.lit(float(most)))
        sums = (counts.join(state.select(F.col("source").alias("wanted"), "multiplier"), same)
                .groupBy("source").agg(F.sum(F.col("n") * F.col("size") * rate).alias("supplied"))
                .withColumnRenamed("source", "wanted"))
        # Below the highest rate, words supplied are also the curvature of the dual.
        step = F.when((F.col("target") > 0) & (F.col("supplied") > 0),
                      (F.col("target") - F.col("supplied")) / F.col("supplied")).otherwise(0.0)
        moved = state.join(sums, same, "left").withColumn("step", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step)))
        state = moved.withColumn("multiplier", F.least(F.col("multiplier") + F.col("step"), F.log(F.lit(float(most))))
                                 ).drop("wanted", "supplied").checkpoint()
        if (state.agg(F.max(F.abs("step"))).first()[0] or 0.0) < tolerance:
            break
    return state.withColumn("rate", F.least(F.exp("multiplier"), F.lit(float(most)))).drop("multiplier", "step")


def mix_sources(docs: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Words that a balanced mix takes of every document: one row per input row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its source's), ``taken`` (words
    taken, repeats counted), ``copies`` (whole copies in that) and ``rate``.

    Null or empty texts have size 0 and are taken 0 times; a null source is a source of
    its own.  No document is taken more than ``most`` times.  Equal input gives equal
    output: places depend on size, id and text only.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("tie")).checkpoint()
    rates = balanced_rates(sizes, source_targets(sizes, most), most)
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    rated = (sizes.join(rates.withColumnRenamed("source", "wanted"), F.col("source").eqNullSafe(F.col("wanted")))
             .withColumn("group", F.pmod("tie", groups)))
    # Copies are whole steps of the running sum of rates, so sizes next to each other even out.
    group = Window.partitionBy("source", "group")
    start = F.pmod(F.xxhash64("source", "group"), F.lit(1000)) / 1000
    placed = (rated.withColumn("place", F.row_number().over(group.orderBy("size", "tie", "doc_id")))
              .withColumn("reached", F.round(F.col("place") * F.col("rate") + start, 9))
              .withColumn("whole", (F.floor("reached") - F.floor(F.round(
                  (F.col("place") - 1) * F.col("rate") + start, 9))).cast("long")))
    # What the copies miss of the group's share is made up from its largest documents on.
    missing = F.round(F.sum(F.col("size") * F.col("rate")).over(group)).cast("long") - F.sum(
        F.col("size") * F.col("whole")).over(group)
    room = F.when(F.col("missing") > 0, F.col("size") * (most - F.col("whole"))).otherwise(F.col("size") * F.col("whole"))
    down = group.orderBy(F.desc("size"), F.desc("tie"), F.desc("doc_id")).rowsBetween(Window.unboundedPreceding, -1)
    made_up = (placed.withColumn("missing", missing).withColumn("room", room)
               .withColumn("used", F.coalesce(F.sum("room").over(down), F.lit(0)))
               .withColumn("part", F.greatest(F.lit(0), F.least("room", F.abs("missing") - F.col("used")))))
    taken = F.col("size") * F.col("whole") + F.signum("missing").cast("long") * F.col("part")
    return made_up.withColumn("taken", taken.cast("long")).select(
        "doc_id", "size", "source_size", "target", "taken",
        F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("long").alias("copies"),
        "rate")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
