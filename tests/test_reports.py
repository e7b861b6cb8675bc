import os

import pytest

from seatwise.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    ("daily_revenue", reports.daily_revenue_job, reports.DAILY_REVENUE_SQL),
    ("route_occupancy_daily", reports.route_occupancy_daily_job, reports.ROUTE_OCCUPANCY_DAILY_SQL),
    ("cancellation_reason_counts", reports.cancellation_reason_counts_job, reports.CANCELLATION_REASON_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
