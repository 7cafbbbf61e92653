"""Cities grouped by how they divide their spending."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

#: Profiles that lie closer together than this are the same.
SAME = 1e-9


def spending_profiles(yearly: DataFrame) -> DataFrame:
    """``city, profile``: the share of each expense code in a city's spending, codes in text order.

    Repeated codes and years add up.  Cities whose spending isn't above zero are left out.
    """
    spent = stored(yearly.where("not is_total and code is not null and spent_total is not null").groupBy("city", "code").agg(
        F.sum("spent_total").alias("spent")), "spending-by-code")
    codes = [r["code"] for r in spent.select("code").distinct().orderBy("code").collect()]  # the chart of accounts
    by_code = spent.groupBy("city").agg(F.sum("spent").alias("whole"), F.map_from_entries(
        F.collect_list(F.struct("code", "spent"))).alias("codes")).where("whole > 0")
    listed = F.transform(F.array(*map(F.lit, codes)), lambda c: F.round(
        F.coalesce(F.try_element_at("codes", c).cast("double"), F.lit(0.0)) / F.col("whole").cast("double"), 12))
    return by_code.select("city", listed.alias("profile"))


def _nearest(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each profile's nearest centre and its distance to it; the first one of equals."""

    @F.pandas_udf("group_no int, distance double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch.to_numpy())
            distances = np.stack([np.linalg.norm(points - c, axis=1) for c in centres], axis=1)
            group = distances.argmin(axis=1)
            yield pd.DataFrame({"group_no": group.astype(np.int32), "distance": distances[np.arange(len(group)), group]})

    return profiles.select("city", "profile", nearest("profile").alias("at")).select("city", "profile", "at.*")


def profile_groups(profiles: DataFrame, k: int) -> DataFrame:
    """Put cities into ``k`` groups of similar profiles, or one per distinct profile if there are fewer.

    Returns ``city, group_no, group_size, distance``, the distance being that to the
    group's mean profile.  Groups are k-means clusters: every city is nearest to its own
    group's mean.  Each new group starts from the profile that lies farthest from its
    mean, and so does one that loses its last city, so none stays empty.  Only the means
    travel, one number per group and expense code.
    """
    profiles = stored(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.sparkSession.createDataFrame([], "city string, group_no int, group_size long, distance double")
    centres = np.array([profiles.agg(Summarizer.mean(array_to_vector("profile")).alias("mean")).first()["mean"].toArray()])
    while True:
        groups = _nearest(profiles, centres).groupBy("group_no").agg(
            Summarizer.mean(array_to_vector("profile")).alias("mean"),
            F.max(F.struct("distance", "profile")).alias("farthest")).orderBy("group_no").collect()
        means = np.array([g["mean"].toArray() for g in groups])
        farthest = max(g["farthest"] for g in groups)
        if len(groups) < k and farthest["distance"] > SAME:
            centres = np.vstack([means, farthest["profile"]])
        elif means.shape == centres.shape and np.abs(means - centres).max() < SAME / 1000:
            break
        else:
            centres = means
    found = _nearest(profiles, centres).drop("profile")
    sizes = found.groupBy("group_no").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "group_no").select("city", "group_no", "group_size", "distance")
