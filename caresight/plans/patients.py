"""What the same patients have in common over time: comorbidity and readmission.

Facts are first reduced to the distinct diagnosis descriptions of a patient (or of a
patient's month). There are at most as many as the diagnosis table has, however many rows
a patient has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresight.model import Tables
from caresight.plans.common import described, descriptions, facts, month_number


# Up to so many ids, a task counts every pair of them in one square of counters (100 MB at most).
IDS_IN_SQUARE = 5_000


def pair_counts(sets: DataFrame, known: DataFrame, largest_square: int = IDS_IN_SQUARE) -> DataFrame:
    """How many of the ``sets``, each an ascending array ``ids``, hold both ``a`` and ``b``, for all ``a < b``.

    ``known`` lists every id that occurs. With few of them, each task adds its sets up in a
    square of counters and passes on one row per pair, however many sets hold it. With more,
    every pair of every set becomes a row.
    """
    listed = np.sort([row[0] for row in known.limit(largest_square + 1).collect()]).astype("int64")
    n = len(listed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        square = np.zeros(n * n, "int32")
        for batch in batches:
            for ids in batch["ids"]:
                places = np.searchsorted(listed, ids)
                square[places[:, None] * n + places] += 1
        for start in range(0, n, 100):  # a hundred ids at a time keep the batches small
            a, b = np.nonzero(np.triu(square[start * n : (start + 100) * n].reshape(-1, n), start + 1))
            yield pd.DataFrame({"a": listed[a + start], "b": listed[b], "n": square[(a + start) * n + b]})

    if n <= largest_square:
        pairs = sets.select("ids").mapInPandas(count, "a bigint, b bigint, n bigint")
    else:
        first = sets.select(F.posexplode("ids").alias("place", "a"), "ids")
        after = F.slice("ids", F.col("place") + 2, F.size("ids"))
        pairs = first.select("a", F.explode(after).alias("b"), F.lit(1).alias("n"))
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n_patients"))


def comorbid_diagnosis_pairs(t: Tables) -> DataFrame:
    """Each two diagnosis descriptions that at least one patient has both of.

    ``lift`` compares the patients with both to the number expected if the two were
    independent: above 1, they occur together more often than by chance. Rows without a
    patient id or a description don't count.
    """
    found = facts(t, "patient_id", "diagnosis_id").where(F.col("patient_id").isNotNull())
    per_patient = (
        found.join(described(t, named=True), "diagnosis_id")
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("description_id")).alias("ids"))
    )
    pairs = pair_counts(per_patient, descriptions(t).where(F.col("diagnosis").isNotNull()).select("description_id"))
    everyone = per_patient.select(F.count("*")).scalar()
    alone = per_patient.select(F.explode("ids").alias("a")).groupBy("a").agg(F.count("*").alias("n_patients"))
    alone = alone.join(descriptions(t).withColumnRenamed("description_id", "a"), "a")
    one = alone.select("a", F.struct("diagnosis", "n_patients").alias("one"))
    other = one.select(F.col("a").alias("b"), F.col("one").alias("other"))
    both = pairs.join(one, "a").join(other, "b")
    low, high = F.least("one", "other"), F.greatest("one", "other")
    expected = low["n_patients"].cast("double") * high["n_patients"]
    return both.select(
        low["diagnosis"].alias("diagnosis_a"),
        high["diagnosis"].alias("diagnosis_b"),
        "n_patients",
        low["n_patients"].alias("n_patients_a"),
        high["n_patients"].alias("n_patients_b"),
        (F.col("n_patients").cast("double") * everyone / expected).alias("lift"),
    )


def readmission_curves(t: Tables) -> DataFrame:
    """Per diagnosis description: the share of patients not yet admitted again, by months.

    An interval starts in each month in which a patient is admitted with the description,
    and finishes in the patient's next month with any admission. Those without one last
    until the latest month of all and are at risk up to then, but never count as
    readmitted (a Kaplan-Meier estimate). NULL descriptions form a group of their own.
    """
    counted = (
        facts(t, "patient_id", "diagnosis_id", "period", "admissions")
        .where((F.col("admissions") > 0) & F.col("patient_id").isNotNull())
        .select("patient_id", "diagnosis_id", month_number().alias("month"))
        .where(F.col("month").isNotNull())
        .join(described(t), "diagnosis_id")
    )
    months = counted.groupBy("patient_id", "month").agg(F.collect_set("description_id").alias("ids"))
    following = F.lead("month").over(Window.partitionBy("patient_id").orderBy("month"))
    latest = counted.select(F.max("month")).scalar()
    intervals = months.withColumn("next", following).select(
        F.explode("ids").alias("description_id"),
        (F.coalesce("next", latest) - F.col("month")).cast("bigint").alias("months"),
        F.col("next").isNotNull().alias("finished"),
    )
    lengths = intervals.groupBy("description_id", "months").agg(
        F.count("*").alias("ending"), F.count_if("finished").alias("readmitted")
    )
    longer = Window.partitionBy("description_id").orderBy(F.desc("months"))
    shorter = Window.partitionBy("description_id").orderBy("months")
    curves = lengths.withColumn("at_risk", F.sum("ending").over(longer)).withColumn(
        "not_readmitted", F.product(1 - F.col("readmitted") / F.col("at_risk")).over(shorter)
    )
    return curves.where("readmitted > 0").join(descriptions(t), "description_id").select(
        "diagnosis", "months", "at_risk", "readmitted", "not_readmitted"
    )
