"""Resolving versions, repeats and corrections: keep the latest row per key.

The reduction is ``row_number() = 1`` over the key. Spark plans that filter as a
partial group limit before the shuffle (``WindowGroupLimit``), so every map task
sends at most one row per key: a key holding a large share of the rows (the
bedside-monitor placeholder id carries about a tenth of all vitals) is collapsed
map-side instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.slices import with_slice
from wardline.schema import ENTITY, HOUR, KEY


def latest_by(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per distinct ``key``: the row whose ``order`` columns are greatest.

    Ties on ``order`` are broken by the whole row's values, so the choice is the
    same for any row order, partitioning or batching of the input, and merging
    the result again with the same rows changes nothing. Rows dealt to slices by ``key``
    are merged in place.
    """
    key = with_slice(df, key)
    payload = [c for c in df.columns if c not in key]
    ranking = [F.col(c).desc_nulls_last() for c in [*order, *payload]]
    w = Window.partitionBy(*key).orderBy(*ranking)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(*df.columns)


def current_patients(patients: DataFrame) -> DataFrame:
    """The admission change feed reduced to each patient's latest version."""
    return latest_by(patients, [ENTITY], ["updated_at"])


def merged_vitals(vitals: DataFrame) -> DataFrame:
    """Charted vitals reduced to the most recently charted row per patient-hour.

    Rows without an hour cannot be placed on the grid and are dropped.
    """
    return latest_by(vitals.where(F.col(HOUR).isNotNull()), KEY, ["charted_at"])


def merged_labs(labs: DataFrame) -> DataFrame:
    """Charted labs reduced to the most recently charted row per patient-hour."""
    return latest_by(labs, KEY, ["charted_at"])
