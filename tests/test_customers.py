import os

import pytest

from seatwise.plans import customers as c
from tests.oracle import assert_same, duck

CASES = [
    ("user_total_spend", c.user_total_spend_job, c.USER_TOTAL_SPEND_SQL),
    ("user_trip_count", c.user_trip_count_job, c.USER_TRIP_COUNT_SQL),
    ("user_average_fare", c.user_average_fare_job, c.USER_AVERAGE_FARE_SQL),
    ("user_recent_trips", c.user_recent_trips_job, c.USER_RECENT_TRIPS_SQL),
    ("user_monthly_spend", c.user_monthly_spend_job, c.USER_MONTHLY_SPEND_SQL),
    ("reservation_buckets", c.reservation_buckets_job, c.RESERVATION_BUCKETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
