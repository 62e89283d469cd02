"""The approximate merchant distinct-user count against the exact one."""

import pytest
from pyspark.sql import functions as F

from riskloom.plans import aggregates
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_users_within_bounds(spark, scale):
    exact = aggregates.merchants_24hr(spark, data_dir(scale))
    approx = aggregates.merchants_24hr_approx(spark, data_dir(scale))
    j = exact.join(approx, ["merchant_name", "window_start"], "full")
    assert j.count() == exact.count() == approx.count()
    e, a = F.col("merchant_unique_users_24hr"), F.col("approx_unique_users")
    assert j.where((e <= 10) & (a != e)).count() == 0
    assert j.where(F.abs(a - e) > F.lit(0.05) * e).count() == 0
    same = ["merchant_transaction_count_24hr", "merchant_avg_amount_24hr"]
    assert exact.select("merchant_name", "window_start", *same).exceptAll(
        approx.select("merchant_name", "window_start", *same)).count() == 0
