"""How hospitals relate to each other: lasting shifts of their share, and shared patients.

Facts are reduced by Spark to one series per hospital, or to one link for each two
hospitals. Only these, which grow with the hospital list and not with the facts, are
worked on in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.model import Tables
from caresight.operators.communities import communities
from caresight.operators.segments import level_segments
from caresight.plans.common import facts, join_hospitals, month_label, month_number

# Months that a level must last, and what a further level costs beside the noise.
SHORTEST_LEVEL = 6
LEVEL_PENALTY = 5


def _levels(series: pd.Series) -> pd.Series:
    found = []
    for values in series:
        steps = np.diff(values)
        noise = float((steps**2).mean()) / 2 if len(steps) else 0.0
        cuts = level_segments(values, SHORTEST_LEVEL, LEVEL_PENALTY * noise * log(len(values)))
        found.append([(a, b - 1, float(np.mean(values[a:b]))) for a, b in cuts])
    return pd.Series(found)


def hospital_level_shifts(t: Tables) -> DataFrame:
    """Per listed hospital: the stretches of months in which its share of all admissions was level.

    Shares are those of each month's admissions at listed hospitals; months without any are
    left out, and a hospital without rows in a month has a share of 0. A new stretch starts
    where the share changed by more than its noise from month to month explains. A
    stretch lasts at least six months.
    """
    monthly = (
        join_hospitals(facts(t, "hospital", "period", "admissions"), t)
        .groupBy("hospital", month_number().alias("month"))
        .agg(F.coalesce(F.sum("admissions"), F.lit(0)).alias("admissions"))
        .where(F.col("month").isNotNull())
    )
    totals = monthly.groupBy("month").agg(F.sum("admissions").alias("admissions")).where("admissions > 0")
    calendar = totals.agg(F.sort_array(F.collect_list(F.struct("month", "admissions"))).alias("calendar"))
    own = monthly.groupBy("hospital").agg(F.map_from_entries(F.collect_list(F.struct("month", "admissions"))).alias("own"))
    share = F.transform(
        "calendar", lambda m: F.coalesce(F.try_element_at("own", m["month"]), F.lit(0)) / m["admissions"].cast("double")
    )
    levels = F.pandas_udf(_levels, "array<struct<first int, last int, share double>>")
    found = own.crossJoin(F.broadcast(calendar)).where(F.size("calendar") > 0).select("hospital", "calendar", share.alias("series"))
    cut = found.select("hospital", "calendar", F.explode(levels("series")).alias("level"))

    def month(place: str):
        return month_label(F.get("calendar", F.col(f"level.{place}"))["month"])

    return cut.select(
        "hospital", month("first").alias("first_period"), month("last").alias("last_period"), F.col("level.share").alias("mean_share")
    )


def _grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = pd.concat(batches)
    if not len(links):
        return
    # Names in code point order, so that the result depends on them alone.
    names = sorted(set(links["a"]) | set(links["b"]))
    place = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    a, b = links["a"].map(place), links["b"].map(place)
    apart = (a != b).to_numpy()
    weights[a[apart], b[apart]] = links["n_patients"][apart]
    group = communities(weights + weights.T)
    first = {g: names[i] for i, g in reversed(list(enumerate(group)))}
    yield pd.DataFrame({"hospital": names, "network": [first[g] for g in group]})


def hospital_patient_networks(t: Tables) -> DataFrame:
    """Every listed hospital with patients, and the network it belongs to, named after its first hospital.

    Two hospitals are linked by the patients who have been at both. Networks have more links
    inside than chance would give (see :func:`~caresight.operators.communities.communities`).
    The links of all hospitals meet in one task: a few hundred hospitals have at most some
    ten thousand links, whatever the number of patients.
    """
    rows = join_hospitals(facts(t, "patient_id", "hospital"), t).where(F.col("patient_id").isNotNull())
    visited = rows.groupBy("patient_id").agg(F.sort_array(F.collect_set("hospital")).alias("names"))
    first = visited.select(F.posexplode("names").alias("place", "a"), "names")
    # A hospital paired with itself keeps those without links in the result.
    links = (
        first.select("a", F.explode(F.slice("names", F.col("place") + 1, F.size("names"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_patients"))
    )
    return links.coalesce(1).mapInPandas(_grouped, "hospital string, network string")
