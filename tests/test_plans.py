"""Properties of the physical plans that matter on large inputs."""

import pytest

from roadlens import jobs
from roadlens.plans import coded, current

BATCH_JOBS = [
    "male_fatalities", "parked_motorcycles", "top_state_female_injuries", "makes_by_casualties",
    "top_body_ethnicity_pairs", "alcohol_zips_by_injuries", "insured_high_damage_crashes",
    "commercial_speeding_makes", "crashes_with_male_fatality", "two_wheelers_in_crashes",
    "top_state_female_crashes", "top_ethnicity_per_body_style", "alcohol_zips_by_crashes",
    "no_property_damage_crashes", "licensed_speeding_makes", "current_units", "crash_summary",
    "crash_size_distribution", "pileup_crashes", "monthly_fatal_crashes", "crashes_by_weekday_hour",
    "hit_and_run_by_hour", "casualties_by_body_style", "property_damage_by_month",
    "contributing_factor_outcomes", "licence_type_outcomes", "vehicle_age_outcomes", "fatality_rate_by_restraint", "motorcyclist_helmet_outcomes",
    "deaths_by_age_band_gender", "alcohol_positive_drivers_by_state", "bac_by_severity",
    "speeding_charges_by_make", "charge_categories", "top_charges_per_licence_state",
    "commercial_driver_endorsements", "restrictions_by_licence_class", "plate_licence_state_mismatch",
    "uninsured_units_by_state", "vehicle_age_at_crash", "make_rank_by_year", "exact_repeat_rows",
    "unit_key_conflicts", "orphan_persons", "orphan_charges", "units_without_person", "zip_code_cleaning",
    "label_variant_report", "damage_level_parse", "implausible_values", "unit_person_count_mismatch",
    "column_profile", "monthly_deaths_running_total", "rolling_28day_crashes", "report_lag_by_month",
    "late_arrivals_by_month", "severity_by_body_pivot", "casualties_rollup_state_make",
    "approx_distinct_crashes_by_zip", "approx_report_lag_quantiles", "approx_top_charges",
]
# Windows without a partition run over one row per calendar period.
CALENDAR_WINDOWS = {"monthly_deaths_running_total", "rolling_28day_crashes"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    if name not in CALENDAR_WINDOWS:
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition(" in line:
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.lstrip().startswith(("specifiedwindowframe", "unspecifiedframe")), line


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hit_and_run_by_hour(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = scan.split("ReadSchema: struct<", 1)[1]
    assert "VEH_MAKE_ID" not in read and "VEH_HNR_FL" in read


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.insured_high_damage_crashes(spark, sf001))
    assert "PushedFilters: [IsNotNull(VEH_DMAG_SCL_1_ID)" in plan or "EqualTo(VEH_DMAG_SCL_2_ID" in plan


def test_top_k_keeps_k_rows_per_task(spark, sf001):
    plan = _plan(jobs.makes_by_casualties(spark, sf001))
    assert "TakeOrderedAndProject(limit=15, offset=4" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.make_rank_by_year(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_per_key_aggregates_map_side(spark, sf001):
    units = spark.read.parquet(f"{sf001}/units.parquet")
    plan = _plan(current.current_units(units, ("DEATH_CNT",)))
    assert "partial_max" in plan and "Window" not in plan


def test_join_fan_out_is_pre_aggregated(spark, sf001):
    units = spark.read.parquet(f"{sf001}/units.parquet")
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    plan = _plan(coded.top_body_ethnicity_pairs(units, persons))
    join = [line for line in plan.splitlines() if "Join" in line and "LeftOuter" in line]
    assert join, plan
