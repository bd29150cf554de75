import pytest

from roadlens import jobs
from roadlens.plans import (
    batch,
    charges,
    crashes,
    cubes,
    current,
    factors,
    fair,
    followups,
    history,
    licences,
    people,
    quality,
    questions,
    release,
    timeline,
)
from tests.oracle import assert_same_rows

CASES = [
    (jobs.crashes_with_male_fatality, questions.CRASHES_WITH_MALE_FATALITY_SQL),
    (jobs.two_wheelers_in_crashes, questions.TWO_WHEELERS_IN_CRASHES_SQL),
    (jobs.top_state_female_crashes, questions.TOP_STATE_FEMALE_CRASHES_SQL),
    (jobs.top_ethnicity_per_body_style, questions.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    (jobs.alcohol_zips_by_crashes, questions.ALCOHOL_ZIPS_BY_CRASHES_SQL),
    (jobs.no_property_damage_crashes, questions.NO_PROPERTY_DAMAGE_CRASHES_SQL),
    (jobs.licensed_speeding_makes, questions.LICENSED_SPEEDING_MAKES_SQL),
    (jobs.current_units, current.CURRENT_UNITS_SQL),
    (jobs.crash_summary, crashes.CRASH_SUMMARY_SQL),
    (jobs.crash_size_distribution, crashes.CRASH_SIZE_DISTRIBUTION_SQL),
    (jobs.pileup_crashes, crashes.PILEUP_CRASHES_SQL),
    (jobs.monthly_fatal_crashes, crashes.MONTHLY_FATAL_CRASHES_SQL),
    (jobs.crashes_by_weekday_hour, crashes.CRASHES_BY_WEEKDAY_HOUR_SQL),
    (jobs.hit_and_run_by_hour, crashes.HIT_AND_RUN_BY_HOUR_SQL),
    (jobs.casualties_by_body_style, crashes.CASUALTIES_BY_BODY_STYLE_SQL),
    (jobs.property_damage_by_month, crashes.PROPERTY_DAMAGE_BY_MONTH_SQL),
    (jobs.contributing_factor_outcomes, crashes.CONTRIBUTING_FACTOR_OUTCOMES_SQL),
    (jobs.licence_type_outcomes, licences.LICENCE_TYPE_OUTCOMES_SQL),
    (jobs.vehicle_age_outcomes, licences.VEHICLE_AGE_OUTCOMES_SQL),
    (jobs.fatality_rate_by_restraint, people.FATALITY_RATE_BY_RESTRAINT_SQL),
    (jobs.motorcyclist_helmet_outcomes, people.MOTORCYCLIST_HELMET_OUTCOMES_SQL),
    (jobs.deaths_by_age_band_gender, people.DEATHS_BY_AGE_BAND_GENDER_SQL),
    (jobs.alcohol_positive_drivers_by_state, people.ALCOHOL_POSITIVE_DRIVERS_BY_STATE_SQL),
    (jobs.bac_by_severity, people.BAC_BY_SEVERITY_SQL),
    (jobs.speeding_charges_by_make, charges.SPEEDING_CHARGES_BY_MAKE_SQL),
    (jobs.charge_categories, charges.CHARGE_CATEGORIES_SQL),
    (jobs.top_charges_per_licence_state, charges.TOP_CHARGES_PER_LICENCE_STATE_SQL),
    (jobs.commercial_driver_endorsements, licences.COMMERCIAL_DRIVER_ENDORSEMENTS_SQL),
    (jobs.restrictions_by_licence_class, licences.RESTRICTIONS_BY_LICENCE_CLASS_SQL),
    (jobs.plate_licence_state_mismatch, licences.PLATE_LICENCE_STATE_MISMATCH_SQL),
    (jobs.uninsured_units_by_state, licences.UNINSURED_UNITS_BY_STATE_SQL),
    (jobs.vehicle_age_at_crash, licences.VEHICLE_AGE_AT_CRASH_SQL),
    (jobs.make_rank_by_year, licences.MAKE_RANK_BY_YEAR_SQL),
    (jobs.unit_key_conflicts, quality.UNIT_KEY_CONFLICTS_SQL),
    (jobs.orphan_persons, quality.ORPHAN_PERSONS_SQL),
    (jobs.orphan_charges, quality.ORPHAN_CHARGES_SQL),
    (jobs.units_without_person, quality.UNITS_WITHOUT_PERSON_SQL),
    (jobs.zip_code_cleaning, quality.ZIP_CODE_CLEANING_SQL),
    (jobs.label_variant_report, quality.LABEL_VARIANT_REPORT_SQL),
    (jobs.damage_level_parse, quality.DAMAGE_LEVEL_PARSE_SQL),
    (jobs.implausible_values, quality.IMPLAUSIBLE_VALUES_SQL),
    (jobs.unit_person_count_mismatch, quality.UNIT_PERSON_COUNT_MISMATCH_SQL),
    (jobs.monthly_deaths_running_total, timeline.MONTHLY_DEATHS_RUNNING_TOTAL_SQL),
    (jobs.rolling_28day_crashes, timeline.ROLLING_28DAY_CRASHES_SQL),
    (jobs.report_lag_by_month, timeline.REPORT_LAG_BY_MONTH_SQL),
    (jobs.late_arrivals_by_month, timeline.LATE_ARRIVALS_BY_MONTH_SQL),
    (jobs.severity_by_body_pivot, cubes.SEVERITY_BY_BODY_PIVOT_SQL),
    (jobs.casualties_rollup_state_make, cubes.CASUALTIES_ROLLUP_STATE_MAKE_SQL),
    (jobs.exact_repeat_rows, quality.EXACT_REPEAT_ROWS_SQL),
    (jobs.column_profile, quality.COLUMN_PROFILE_SQL),
    (jobs.current_units_ties, history.CURRENT_UNITS_TIES_SQL),
    (jobs.unit_version_history, history.UNIT_VERSION_HISTORY_SQL),
    (jobs.units_changed_between, history.UNITS_CHANGED_BETWEEN_SQL),
    (jobs.casualties_known_by_month, history.CASUALTIES_KNOWN_BY_MONTH_SQL),
    (jobs.factor_combinations, factors.FACTOR_COMBINATIONS_SQL),
    (jobs.make_deaths_vs_expected, fair.MAKE_DEATHS_VS_EXPECTED_SQL),
    (jobs.public_person_release, release.PUBLIC_PERSON_RELEASE_SQL),
    (jobs.crashes_soon_after_another, followups.CRASHES_SOON_AFTER_ANOTHER_SQL),
    (jobs.crash_report_lines, batch.CRASH_REPORT_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
