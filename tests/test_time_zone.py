import pytest

from roadlens import jobs
from roadlens.plans import crashes, exports, licences, quality, timeline
from tests.oracle import assert_same_rows

CASES = [
    (jobs.crashes_by_weekday_hour, crashes.CRASHES_BY_WEEKDAY_HOUR_SQL),
    (jobs.monthly_fatal_crashes, crashes.MONTHLY_FATAL_CRASHES_SQL),
    (jobs.hit_and_run_by_hour, crashes.HIT_AND_RUN_BY_HOUR_SQL),
    (jobs.make_rank_by_year, licences.MAKE_RANK_BY_YEAR_SQL),
    (jobs.implausible_values, quality.IMPLAUSIBLE_VALUES_SQL),
    (jobs.rolling_28day_crashes, timeline.ROLLING_28DAY_CRASHES_SQL),
    (jobs.late_arrivals_by_month, timeline.LATE_ARRIVALS_BY_MONTH_SQL),
    (jobs.partitioned_units_export, exports.PARTITIONED_UNITS_EXPORT_SQL),
]


@pytest.fixture
def far_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_calendar_answers_ignore_the_session_time_zone(spark, sf001, far_time_zone, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
