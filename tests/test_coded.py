import pytest

from roadlens import jobs
from roadlens.plans import coded
from tests.oracle import assert_same_rows

CASES = [
    (jobs.male_fatalities, coded.MALE_FATALITIES_SQL),
    (jobs.parked_motorcycles, coded.PARKED_MOTORCYCLES_SQL),
    (jobs.top_state_female_injuries, coded.TOP_STATE_FEMALE_INJURIES_SQL),
    (jobs.makes_by_casualties, coded.MAKES_BY_CASUALTIES_SQL),
    (jobs.top_body_ethnicity_pairs, coded.TOP_BODY_ETHNICITY_PAIRS_SQL),
    (jobs.alcohol_zips_by_injuries, coded.ALCOHOL_ZIPS_BY_INJURIES_SQL),
    (jobs.insured_high_damage_crashes, coded.INSURED_HIGH_DAMAGE_CRASHES_SQL),
    (jobs.commercial_speeding_makes, coded.COMMERCIAL_SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_coded_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_coded_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
