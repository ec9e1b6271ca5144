"""The clean release and the hours that stays cover."""

import pytest

from helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql
from wardline.plans import validation
from wardline.sources import fs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_completeness_by_hour(spark, data_root, folder):
    got = validation.stay_completeness_by_hour(spark, f"{data_root}/{folder}")
    rows = rows_of_spark(got)
    assert_same_rows(rows, rows_of_sql(duck(f"{data_root}/{folder}"), validation.STAY_COMPLETENESS_SQL))
    stays = [r[1] for r in sorted(rows)]
    assert stays == sorted(stays, reverse=True)
    assert sum(r[1] - r[4] for r in rows) == validation.series_gaps(spark, f"{data_root}/{folder}").count()
