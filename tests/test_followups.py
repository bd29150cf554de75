"""Crashes soon after another one.  All rows are made up for the test."""

import datetime as dt

from roadlens.plans.followups import crashes_soon_after_another
from tests.builders import T0, person, rows_df, unit


def test_limits_midnight_and_ties(spark):
    evening = T0.replace(hour=23, minute=0, second=0)
    after = {1: 0, 2: 0, 3: 7200, 4: 7201, 5: 3600}  # seconds; the third is past midnight
    units = [unit(c, 1, CRASH_TS=evening + dt.timedelta(seconds=s)) for c, s in after.items()]
    people = [person(c, 1, 1, DRVR_ZIP="78701-1234") for c in after] + [person(5, 9, 1, DRVR_ZIP="78702"), person(6, 1, 1)]
    rows = crashes_soon_after_another(rows_df(spark, "units", units), rows_df(spark, "persons", people * 2)).collect()
    assert {(r.CRASH_ID, r.zip): (r.n_earlier, r.prior_crash_id) for r in rows} == {
        (5, "78701"): (2, 1),
        (3, "78701"): (3, 5),
        (4, "78701"): (2, 3),
    }
