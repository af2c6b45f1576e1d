"""Unusual local excesses of admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.model import Tables
from caresight.plans.common import described, descriptions, join_hospitals, join_regions, month_label, month_number

LONGEST_RUN = 6  # months
SAME_SCORE = 1e-9


def diagnosis_outbreak_signals(t: Tables) -> DataFrame:
    """For each diagnosis description, the region and run of months with the most striking excess.

    A run of 1 to 6 calendar months in one region is held against what the region's part and
    the run's part in all admissions of the description lead to expect. The score is the
    log-likelihood ratio of a higher rate inside against one rate everywhere. Of equal
    scores the shorter run wins, then the earlier, then the region first in text order.
    Descriptions without any excess, such as those seen in one region only, have no row.

    Facts shrink to one count per description, region and month before anything is ranked.
    Only runs that start with a month with admissions are tried, since cutting off an empty
    month never lowers a score.
    """
    per_key = (
        t.clinic_stats.groupBy("hospital", "diagnosis_id", month_number().alias("month"))
        .agg(F.sum("admissions").alias("n"))
        .where(F.col("month").isNotNull() & (F.col("n") > 0))
    )
    placed = join_regions(join_hospitals(per_key, t, with_region=True), t)
    cells = placed.join(described(t), "diagnosis_id").groupBy("description_id", "region", "month").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("description_id", "region")
    everywhere = Window.partitionBy("description_id")

    def run(window, length):
        return F.sum("n").over(window.orderBy("month").rangeBetween(0, length - 1))

    runs = F.array(*(
        F.struct(F.lit(length).alias("length"), run(own, length).alias("c"), run(everywhere, length).alias("t"))
        for length in range(1, LONGEST_RUN + 1)
    ))
    tried = cells.select(
        "description_id", "region", "month",
        F.sum("n").over(everywhere).alias("all"), F.sum("n").over(own).alias("r"), runs.alias("runs"),
    ).select("*", F.inline("runs"))
    # Compared as whole numbers, so that rounding never turns "as expected" into an excess.
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("c", "all", "r", "t")}
    c, total = F.col("c").cast("double"), F.col("all").cast("double")
    expected = F.col("r").cast("double") * F.col("t") / total
    outside = F.when(F.col("c") < F.col("all"), (total - c) * F.ln((total - c) / (total - expected))).otherwise(0.0)
    scored = tried.where(exact["c"] * exact["all"] > exact["r"] * exact["t"]).select(
        "description_id", "region", "month", "length", "c", expected.alias("e"), (c * F.ln(c / expected) + outside).alias("score")
    )
    best = scored.withColumn("best", F.max("score").over(everywhere)).where(F.col("score") >= F.col("best") - SAME_SCORE)
    first = best.groupBy("description_id").agg(F.min(F.struct("length", "month", "region", "c", "e", "score")).alias("won"))
    return first.select("description_id", "won.*").join(descriptions(t), "description_id").select(
        "diagnosis", "region",
        month_label(F.col("month")).alias("first_period"),
        month_label(F.col("month") + F.col("length") - 1).alias("last_period"),
        F.col("c").alias("admissions"), F.col("e").alias("expected_admissions"), "score",
    )
