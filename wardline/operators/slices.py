"""Tables dealt to the same slices of the total order by patient and hour.

Joining series by patient and hour, joining the result to patients and sorting it would
shuffle the rows three times, twice at their full width. Here every table is dealt once, to
the partition that its rows have in the final order. All joins then find their rows in
place, and sorted partitions are a sorted table.

Slices begin at keys drawn from the data, so they hold about equally many rows, however ids
are spread. An id with very many rows takes up several slices. Where slices begin never
changes a result, only how even the tasks are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.schema import ENTITY, HOUR, KEY

SLICE = "_slice"
#: Rows of all series together in one slice.
ROWS_PER_SLICE = 1_000_000
#: Fewer rows aren't worth a slice of their own, even if there are idle cores.
LEAST_ROWS = 50_000
#: Keys drawn for each slice to find where it begins.
KEYS_PER_SLICE = 200
#: Hours are ints; these come before and after all of them.
FIRST_HOUR, LAST_HOUR = -(2**31), 2**31 - 1


def with_slice(df: DataFrame, key: list[str]) -> list[str]:
    """``key``, after the slice if ``df`` is dealt to slices, so that equal keys are found in place."""
    return [SLICE, *key] if SLICE in df.columns else key


class Slices:
    """Slices of at most about ``ROWS_PER_SLICE`` rows for the patients and hours of ``series``."""

    def __init__(self, *series: DataFrame):
        total = sum(s.count() for s in series)
        cores = series[0].sparkSession.sparkContext.defaultParallelism
        self.n = max(total // ROWS_PER_SLICE, min(total // LEAST_ROWS, cores - 1)) + 1
        self.starts: list[tuple[int, int]] = []
        if self.n > 1:
            share = min(1.0, self.n * KEYS_PER_SLICE / total)
            keys = reduce(DataFrame.unionByName, [s.select(*KEY) for s in series]).sample(share, seed=1).dropna()
            drawn = sorted((r[ENTITY], r[HOUR]) for r in keys.collect())
            self.starts = sorted({drawn[i * len(drawn) // self.n] for i in range(1, self.n)} if drawn else set())

    def _at(self, hour: Column) -> Column:
        """The slice of a patient's hour: how many of the other slices begin at or before it."""
        if not self.starts:
            return F.lit(0)
        ids, hours = (F.array(*[F.lit(start[i]).cast(kind) for start in self.starts]) for i, kind in ((0, "long"), (1, "int")))
        steps = F.array(*[F.lit(2**k) for k in reversed(range(len(self.starts).bit_length()))])

        def further(at: Column, step: Column) -> Column:
            """A step of a binary search; beyond the last start there is null, which is never passed."""
            other = at + step - 1
            begun = (F.get(ids, other) < F.col(ENTITY)) | ((F.get(ids, other) == F.col(ENTITY)) & (F.get(hours, other) <= hour))
            return F.when(begun, at + step).otherwise(at)

        return F.coalesce(F.aggregate(steps, F.lit(0), further), F.lit(0))

    def deal(self, series: DataFrame) -> DataFrame:
        """``series`` with each row in its slice. Rows without a patient or an hour have none and are left out."""
        return series.dropna(subset=KEY).withColumn(SLICE, self._at(F.col(HOUR))).repartitionById(self.n, SLICE)

    def deal_to_all_hours(self, patients: DataFrame) -> DataFrame:
        """``patients`` with each row in every slice that can hold hours of its patient."""
        touched = F.sequence(self._at(F.lit(FIRST_HOUR)), self._at(F.lit(LAST_HOUR)))
        return patients.dropna(subset=[ENTITY]).withColumn(SLICE, F.explode(touched)).repartitionById(self.n, SLICE)
