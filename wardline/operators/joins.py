"""Joins of the panel: series to series, series to admissions, cohorts.

No side is forced to broadcast: the admissions table grows with the data, so the
planner and adaptive execution choose between a broadcast and a sort-merge join
from runtime sizes, and split skewed partitions (the placeholder id) when needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import trimmed
from wardline.operators.slices import with_slice
from wardline.schema import ENTITY, KEY, LAB_VALUES, PATIENT_ATTRIBUTES, VITALS_COLUMNS

#: Rows that one task joins to the rows of their patients.
ROWS_PER_TASK = 500_000


def _assert_no_clash(left: DataFrame, right: DataFrame, on: list[str]) -> None:
    clash = (set(left.columns) & set(right.columns)) - set(on)
    if clash:
        raise ValueError(f"joined tables share non-key columns: {sorted(clash)}")


def join_series(vitals: DataFrame, labs: DataFrame) -> DataFrame:
    """Inner equi-join of the two series on (patient, hour).

    A null hour matches nothing; a key repeated m times on one side and n times
    on the other gives m x n rows. Output: vitals columns, then lab values. Series dealt
    to the same slices stay in them.
    """
    on = with_slice(vitals, KEY)
    columns = with_slice(vitals, VITALS_COLUMNS)
    left = vitals.select(*columns)
    right = labs.select(*on, *LAB_VALUES)
    _assert_no_clash(left, right, on)
    return left.join(right, on, "inner").select(*columns, *LAB_VALUES)


def attach_patients(series: DataFrame, patients_current: DataFrame, split_hot: bool = False) -> DataFrame:
    """Left join of hourly rows to one row per patient; orphans keep null attributes.

    ``split_hot`` joins the rows of ids that hold a large share of ``series``
    through a broadcast of their few patient rows (see :func:`skew_safe_left_join`);
    use it when ``series`` is a raw feed with a hot id.
    """
    on = with_slice(series, [ENTITY])
    right = patients_current.select(*on, *PATIENT_ATTRIBUTES)
    _assert_no_clash(series, right, on)
    joined = skew_safe_left_join(series, right, ENTITY) if split_hot else series.join(right, on, "left")
    return joined.select(*series.columns, *PATIENT_ATTRIBUTES)


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Key values that hold more than ``share`` of the rows; at most ``1 / share``."""
    return _hot_and_total(df, key, share)[0]


def _hot_and_total(df: DataFrame, key: str, share: float) -> tuple[list, int]:
    """The hot keys of ``df`` and its number of rows.

    Counting per key combines map-side, and only the ``1 / share`` largest counts
    and the total reach the driver.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = per_key.where(F.col(key).isNotNull()).orderBy(F.col("_n").desc()).limit(int(1 / share)).collect()
    total = per_key.agg(F.sum("_n")).first()[0] or 0
    return [r[key] for r in top if r["_n"] > total * share], total


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """``left`` left-joined to ``right`` (unique per key) without shuffling hot keys.

    Rows of hot keys (see :func:`hot_keys`) join a broadcast of the right side's
    rows for those keys, which is at most one row per hot key; all other rows
    take the shuffled join. The two parts are disjoint, so their union is the
    plain left join. Many rows are dealt about ``ROWS_PER_TASK`` to a task, so the
    memory of a task that goes on with them doesn't grow with the table.
    """
    hot, total = _hot_and_total(left, key, share)
    is_hot = F.col(key).isin(*hot)
    cold = left.where(~is_hot | F.col(key).isNull()) if hot else left
    if total > ROWS_PER_TASK:
        n_tasks = max(total // ROWS_PER_TASK + 1, left.sparkSession.sparkContext.defaultParallelism)
        # Both sides are dealt alike, or the rows would follow the partitions that the other side has already.
        cold_part = cold.repartition(n_tasks, key).join(right.repartition(n_tasks, key), key, "left")
    else:
        cold_part = cold.join(right, key, "left")
    if not hot:
        return cold_part
    hot_part = left.where(is_hot).join(F.broadcast(right.where(is_hot)), key, "left")
    return hot_part.unionByName(cold_part)


def normalised_cohort(c: str = "cohort"):
    """Cohort names compare after trimming white space and lower-casing."""
    return F.lower(trimmed(c))


def cohort_ids(cohort_members: DataFrame, cohort: str) -> DataFrame:
    """Distinct patient ids of one named cohort."""
    wanted = cohort.strip().lower()
    return (
        cohort_members.where(normalised_cohort() == F.lit(wanted))
        .select(ENTITY)
        .distinct()
    )


def restrict_to(df: DataFrame, ids: DataFrame, split_hot: bool = False) -> DataFrame:
    """Rows of ``df`` whose patient is in ``ids``, each exactly once (a semi join).

    With ``split_hot``, ids holding a large share of ``df`` (see :func:`hot_keys`)
    are settled by a membership test of at most ``1 / share`` values: their rows
    are kept or dropped by a filter and never take part in the join.
    """
    ids = ids.select(ENTITY)
    if not split_hot:
        return df.join(ids, ENTITY, "left_semi")
    hot = hot_keys(df, ENTITY)
    if not hot:
        return df.join(ids, ENTITY, "left_semi")
    members = [r[ENTITY] for r in ids.where(F.col(ENTITY).isin(*hot)).distinct().collect()]
    is_hot = F.col(ENTITY).isin(*hot)
    kept_hot = df.where(F.col(ENTITY).isin(*members)) if members else None
    cold = df.where(~is_hot | F.col(ENTITY).isNull()).join(ids, ENTITY, "left_semi")
    return cold if kept_hot is None else kept_hot.unionByName(cold)


def first_n_ids(patients: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct patient ids, ranked from 1.

    A top-k: each task keeps its n smallest ids before the single final merge, so
    the work is bounded by n per task, not by the table size.
    """
    if n < 0:
        raise ValueError("the number of patients must not be negative")
    ids = patients.select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()
    top = ids.orderBy(ENTITY).limit(n)
    return top.select(
        ENTITY, F.row_number().over(Window.orderBy(ENTITY)).cast("int").alias("rank")
    )
