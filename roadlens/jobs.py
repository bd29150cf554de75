"""Ready-to-run jobs: each takes a SparkSession and a folder holding the
crash tables as ``<name>.parquet`` and returns the analysis as a lazy
DataFrame.  These are the entry points a scheduler or notebook calls; the
analyses themselves take DataFrames and live in :mod:`roadlens.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens import sources
from roadlens.plans import approx, batch, exports, model
from roadlens.plans import charges as charge_plans
from roadlens.plans import (
    coded,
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
from roadlens.schema import CRASH_TABLES
from roadlens.session import run_folder


def crash_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One crash table of a folder of Parquet files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def male_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths summed over persons recorded as killed and male (repeats count
    each time); one row, or none when nothing matches."""
    return coded.male_fatalities(crash_table(spark, folder, "persons"))


def parked_motorcycles(spark: SparkSession, folder: str) -> DataFrame:
    """Unit numbers summed over parked motor-vehicle motorcycles, labelled as
    one motorcycle group; one row, or none when nothing matches."""
    return coded.parked_motorcycles(crash_table(spark, folder, "units"))


def top_state_female_injuries(spark: SparkSession, folder: str) -> DataFrame:
    """Licence state or states with the most injuries summed over female
    persons; every tie is kept and the NULL state is left out."""
    return coded.top_state_female_injuries(crash_table(spark, folder, "persons"))


def makes_by_casualties(spark: SparkSession, folder: str) -> DataFrame:
    """Makes ranked by summed injuries plus deaths (a NULL in either loses the
    unit), positions ``lo`` to ``hi``. The NULL make is a group and the text
    ``NA`` an ordinary make."""
    return coded.makes_by_casualties(crash_table(spark, folder, "units"))


def top_body_ethnicity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of units left-joined to persons with an ethnicity, counted per
    (body style, ethnicity), the ``k`` largest pairs overall. Units without
    such a person count once with a NULL ethnicity; fan-out counts."""
    return coded.top_body_ethnicity_pairs(
        crash_table(spark, folder, "units"), crash_table(spark, folder, "persons")
    )


def alcohol_zips_by_injuries(spark: SparkSession, folder: str) -> DataFrame:
    """Driver ZIPs by the injuries of alcohol-related cars, the unit's injuries
    counted once per joined person; the ``k`` largest."""
    return coded.alcohol_zips_by_injuries(
        crash_table(spark, folder, "units"), crash_table(spark, folder, "persons")
    )


def insured_high_damage_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes with a liability-insured car whose first damage scale
    is above ``min_level`` and whose second reads ``NO DAMAGE``. A NULL
    crash id counts as one value; always one row."""
    return coded.insured_high_damage_crashes(crash_table(spark, folder, "units"))


def commercial_speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Makes by speeding charges of commercial drivers, after keeping the
    ``n_colours`` commonest colours of those charge rows and then the
    ``n_states`` commonest licence states of what is left; the ``k`` top."""
    return coded.commercial_speeding_makes(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
        crash_table(spark, folder, "charges"),
    )


def crashes_with_male_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct crashes in which a male person was killed."""
    return questions.crashes_with_male_fatality(crash_table(spark, folder, "persons"))


def two_wheelers_in_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct motorcycle units (unit keys), parked or not."""
    return questions.two_wheelers_in_crashes(crash_table(spark, folder, "units"))


def top_state_female_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Licence state or states with the most distinct crashes involving a
    female person; ties kept."""
    return questions.top_state_female_crashes(crash_table(spark, folder, "persons"))


def top_ethnicity_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    """For each body style, the ethnic group or groups most frequent among the
    persons of its units (joined rows, fan-out counted); ties kept."""
    return questions.top_ethnicity_per_body_style(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def alcohol_zips_by_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Driver ZIPs by distinct alcohol-related car crashes, the ``k`` top."""
    return questions.alcohol_zips_by_crashes(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def no_property_damage_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes with an insured car damaged above ``min_level`` on
    either scale and no damaged property on record."""
    return questions.no_property_damage_crashes(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "damages"),
    )


def licensed_speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Makes by distinct licensed drivers charged with speeding, among the
    ``n_colours`` commonest vehicle colours over all units and the
    ``n_states`` licence states with the most charges; the ``k`` top."""
    return questions.licensed_speeding_makes(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
        crash_table(spark, folder, "charges"),
    )


def current_units(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct unit key with its latest ``LOAD_TS``: the key and
    ``columns`` (default: every column, in table order)."""
    return current.current_units(crash_table(spark, folder, "units"))


def crash_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per crash of the current units: time, units, persons, deaths and
    injuries."""
    return crashes.crash_summary(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def crash_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many crashes involve 1, 2, 3, ... distinct unit numbers."""
    return crashes.crash_size_distribution(crash_table(spark, folder, "units"))


def pileup_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes with at least ``min_units`` current units, with their UTC date
    and deaths."""
    return crashes.pileup_crashes(crash_table(spark, folder, "units"))


def monthly_fatal_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of the crash: crashes, crashes with a death, deaths."""
    return crashes.monthly_fatal_crashes(crash_table(spark, folder, "units"))


def crashes_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes by UTC weekday (1 = Monday) and hour of their first
    unit's time."""
    return crashes.crashes_by_weekday_hour(crash_table(spark, folder, "units"))


def hit_and_run_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current units flagged hit-and-run, by UTC hour of the crash."""
    return crashes.hit_and_run_by_hour(crash_table(spark, folder, "units"))


def casualties_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    """Current units, injuries and deaths per body style, with deaths per
    thousand units."""
    return crashes.casualties_by_body_style(crash_table(spark, folder, "units"))


def fatality_rate_by_restraint(spark: SparkSession, folder: str) -> DataFrame:
    """Share of drivers and passengers killed, by restraint used."""
    return people.fatality_rate_by_restraint(crash_table(spark, folder, "persons"))


def motorcyclist_helmet_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of motorcycle drivers by helmet use."""
    return people.motorcyclist_helmet_outcomes(crash_table(spark, folder, "persons"))


def deaths_by_age_band_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Persons and deaths by ten-year age band and gender."""
    return people.deaths_by_age_band_gender(crash_table(spark, folder, "persons"))


def alcohol_positive_drivers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers, alcohol-tested drivers and positive results by licence state."""
    return people.alcohol_positive_drivers_by_state(crash_table(spark, folder, "persons"))


def bac_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Blood-alcohol results by injury severity: count, mean and maximum."""
    return people.bac_by_severity(crash_table(spark, folder, "persons"))


def speeding_charges_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Speed-related charges (exact repeats once) per make of the charged
    person's current unit, with the number of distinct units charged.
    Charges are counted per unit key before the join, so each unit key is
    one row on both sides."""
    return charge_plans.speeding_charges_by_make(
        crash_table(spark, folder, "charges"),
        crash_table(spark, folder, "units"),
    )


def charge_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Charges and distinct charged persons per offence category."""
    return charge_plans.charge_categories(crash_table(spark, folder, "charges"))


def top_charges_per_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` most frequent normalised charges per driver licence state,
    ties kept. Charges and persons are counted per person key first, so a
    person with many charges or repeated rows never multiplies rows."""
    return charge_plans.top_charges_per_licence_state(
        crash_table(spark, folder, "charges"),
        crash_table(spark, folder, "persons"),
    )


def commercial_driver_endorsements(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct units driven by commercial licence holders, per endorsement
    they hold (NULL for a unit with none)."""
    return licences.commercial_driver_endorsements(
        crash_table(spark, folder, "persons"),
        crash_table(spark, folder, "endorsements"),
    )


def restrictions_by_licence_class(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct units per (driver licence class, restriction)."""
    return licences.restrictions_by_licence_class(
        crash_table(spark, folder, "persons"),
        crash_table(spark, folder, "restrictions"),
    )


def plate_licence_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised plate state, drivers of current units and how many hold a
    licence from another state."""
    return licences.plate_licence_state_mismatch(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def uninsured_units_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current motor-vehicle units without a recorded proof of
    financial responsibility, by plate state."""
    return licences.uninsured_units_by_state(crash_table(spark, folder, "units"))


def vehicle_age_at_crash(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vehicle age in the crash year, by body style, over current units
    with a plausible model year (1900 to the crash year plus one)."""
    return licences.vehicle_age_at_crash(crash_table(spark, folder, "units"))


def make_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` makes with the most current units per UTC crash year, ties
    kept."""
    return licences.make_rank_by_year(crash_table(spark, folder, "units"))


def unit_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Unit keys reported in two or more distinct versions, with their arrival
    span and whether the death count changed (NULL a value of its own)."""
    return quality.unit_key_conflicts(crash_table(spark, folder, "units"))


def orphan_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Person keys whose unit key is in no units row (a NULL key part never
    matches), with their number of rows."""
    return quality.orphan_persons(
        crash_table(spark, folder, "persons"),
        crash_table(spark, folder, "units"),
    )


def orphan_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charged person keys that are in no persons row, with their number of
    charges."""
    return quality.orphan_charges(
        crash_table(spark, folder, "charges"),
        crash_table(spark, folder, "persons"),
    )


def units_without_person(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit description: current unit keys and those with no persons row."""
    return quality.units_without_person(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def zip_code_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Persons rows and distinct raw spellings per cleaned five-digit ZIP."""
    return quality.zip_code_cleaning(crash_table(spark, folder, "persons"))


def label_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Make and licence-state labels spelled several ways that differ only by
    case or surrounding spaces."""
    return quality.label_variant_report(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def damage_level_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every damage-scale label with its numeric level and its use on each
    scale; one scan, both scales unpivoted into one grouping."""
    return quality.damage_level_parse(crash_table(spark, folder, "units"))


def implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each plausibility rule; always seven rows."""
    return quality.implausible_values(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def unit_person_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current units whose death count is below the deaths of their distinct
    persons rows."""
    return quality.unit_person_count_mismatch(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def monthly_deaths_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths of current units per UTC month, every month from the first to the
    last, with the running total."""
    return timeline.monthly_deaths_running_total(crash_table(spark, folder, "units"))


def rolling_28day_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per UTC date of their first unit, every date from the first to
    the last, with the total of the trailing ``days`` days."""
    return timeline.rolling_28day_crashes(crash_table(spark, folder, "units"))


def report_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC crash month: unit keys and the exact lower median and 90th
    percentile of the first-report lag in hours."""
    return timeline.report_lag_by_month(crash_table(spark, folder, "units"))


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival month: rows received and rows that arrived more than
    ``late_hours`` after their crash (all rows, repeats included)."""
    return timeline.late_arrivals_by_month(crash_table(spark, folder, "units"))


def severity_by_body_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct persons of current units counted per body style, one column per
    injury severity. Persons are counted per unit and severity before the
    join, and the pivot values are fixed, so Spark plans one aggregation
    without first scanning for them."""
    return cubes.severity_by_body_pivot(
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "persons"),
    )


def casualties_rollup_state_make(spark: SparkSession, folder: str) -> DataFrame:
    """Current units, deaths and injuries per (plate state, make), per plate
    state and in total, told apart by ``level`` 0, 1 and 2."""
    return cubes.casualties_rollup_state_make(crash_table(spark, folder, "units"))


def crash_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six crash tables of a folder of Parquet files."""
    return {t: crash_table(spark, folder, t) for t in CRASH_TABLES}


def exact_repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows over all columns, and repeats."""
    return quality.exact_repeat_rows(crash_tables(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of every
    table."""
    return quality.column_profile(crash_tables(spark, folder))


def approx_distinct_crashes_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct crashes per raw driver ZIP from a DataSketches HLL
    sketch with 2^``lg_k`` buckets (relative standard error about 1.04 /
    2^(lg_k/2), 1.6% at 12). While a group is small the sketch keeps a list
    of hashed coupons, so small counts are exact; this is why it is
    preferred here over ``approx_count_distinct``, whose register collisions
    can halve a count of two."""
    return approx.approx_distinct_crashes_by_zip(crash_table(spark, folder, "persons"))


def approx_report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC crash year: unit keys, and the median, 90th and 99th percentile
    of the first-report lag in hours from a quantile sketch. Each returned
    value is an actual lag whose rank is within ``n / accuracy`` of the
    exact rank."""
    return approx.approx_report_lag_quantiles(crash_table(spark, folder, "units"))


def approx_top_charges(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most frequent normalised charge texts with their counts."""
    return approx.approx_top_charges(crash_table(spark, folder, "charges"))


def severity_risk_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the severity model on the non-held-out crashes, store it under
    ``model_path`` (default: a new folder under the checkpoint root) and
    return the held-out scores."""
    path = model_path or run_folder(spark, "severity_model")
    return model.severity_risk_model(
        crash_table(spark, folder, "persons"), crash_table(spark, folder, "units"), path
    )


def crash_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every crash table of the folder, casting known columns by name,
    and report rows and columns found per table."""
    return sources.table_load_report(sources.load_crash_tables(spark, folder, format="parquet"))


def typed_crash_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate every crash table read as text, store clean and quarantined
    rows under ``out_dir`` and report the counts."""
    out = out_dir or run_folder(spark, "typed_crash_load")
    tables = {t: sources.validate.as_text(crash_table(spark, folder, t)) for t in CRASH_TABLES}
    return sources.typed_load(spark, tables, out)


def capped_table_read(spark: SparkSession, folder: str, nrows: int | None = None) -> DataFrame:
    """The units table, at most ``nrows`` rows of it (all rows by default)."""
    return sources.read_table(spark, f"{folder.rstrip('/')}/units.parquet", format="parquet", nrows=nrows)


def report_tsv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The distinct ethnicity labels written as a one-file report and read
    back."""
    out = out_dir or run_folder(spark, "report_tsv_roundtrip")
    labels = crash_table(spark, folder, "persons").select("PRSN_ETHNICITY_ID").distinct()
    return sources.report_roundtrip(spark, labels, out)


def format_roundtrip(spark: SparkSession, folder: str, format: str = "csv", out_dir: str | None = None) -> DataFrame:
    """The charges table written in ``format`` and read back."""
    out = out_dir or run_folder(spark, f"format_roundtrip_{format}")
    return sources.format_roundtrip(spark, crash_table(spark, folder, "charges"), out, format)


def crash_report_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The eight classic reports of the folder's tables, one TSV folder each."""
    out = out_dir or run_folder(spark, "crash_report_batch")
    return batch.crash_report_batch(spark, folder, out, format="parquet")


def person_crash_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The flat person extract, written partitioned by crash year."""
    out = out_dir or run_folder(spark, "person_crash_extract")
    return exports.person_crash_extract(
        spark,
        crash_table(spark, folder, "persons"),
        crash_table(spark, folder, "units"),
        crash_table(spark, folder, "charges"),
        out,
    )


def partitioned_units_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The current units exported by crash year and month."""
    out = out_dir or run_folder(spark, "partitioned_units_export")
    return exports.partitioned_units_export(spark, crash_table(spark, folder, "units"), out)


def property_damage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of the crash (least CRASH_TS in units): crashes with a
    damaged-property record and distinct damaged-property records. The
    damages rows are counted per crash before the join, so a crash with many
    records is one row in it."""
    return crashes.property_damage_by_month(
        crash_table(spark, folder, "damages"),
        crash_table(spark, folder, "units"),
    )


def contributing_factor_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per contributing factor named on a current unit (any of its three factor
    columns, counted once per unit): units, units with a death, deaths,
    injuries and the share of units with a death. Shows which recorded
    factors go with fatal outcomes."""
    return crashes.contributing_factor_outcomes(crash_table(spark, folder, "units"))


def licence_type_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver licence type: distinct drivers, drivers killed, and the share
    of their units with any death (the unit's DEATH_CNT above 0 on its
    current version). Drivers are counted per unit and licence type before
    the join, so a unit with many driver rows is one row in it."""
    return licences.licence_type_outcomes(crash_table(spark, folder, "units"), crash_table(spark, folder, "persons"))


def vehicle_age_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Occupant outcomes by vehicle age band (crash year minus model year, in
    bands of ``band_years``, over current units with a plausible model year
    from 1900 to the crash year plus one): distinct persons, persons killed
    and the kill rate. Persons are counted per unit first."""
    return licences.vehicle_age_outcomes(crash_table(spark, folder, "units"), crash_table(spark, folder, "persons"))


def current_units_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row of each unit, whole, with one rule for ties."""
    return history.current_units_ties(crash_table(spark, folder, "units"))


def unit_version_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every unit with the time it was valid, stored as a table
    from which :func:`roadlens.plans.history.units_known_at` reads any state."""
    out = out_dir or run_folder(spark, "unit_version_history")
    history.store_history(crash_table(spark, folder, "units"), out)
    return history.read_history(spark, out)


def units_changed_between(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to remove from and add to the current units of 1 December 2023 to
    have those of 1 January 2024."""
    return history.units_changed_between(crash_table(spark, folder, "units"))


def casualties_known_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Casualties of each crash month as known at the end of each later month."""
    return history.casualties_known_by_month(crash_table(spark, folder, "units"))


def factor_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of contributing factors that at least one crash in 200 has,
    and how often those crashes are fatal."""
    return factors.factor_combinations(crash_table(spark, folder, "units"))


def make_deaths_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per make beside those expected for the same vehicles and persons."""
    return fair.make_deaths_vs_expected(crash_table(spark, folder, "persons"), crash_table(spark, folder, "units"))


def public_person_release(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Person outcomes without anyone who stands out, stored for publication."""
    out = out_dir or run_folder(spark, "public_person_release")
    table = release.public_person_release(crash_table(spark, folder, "persons"), crash_table(spark, folder, "units"))
    table.write.parquet(out)
    return spark.read.parquet(out)


def crashes_soon_after_another(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes within two hours after another one with the same driver ZIP code,
    as candidates for follow-on crashes."""
    return followups.crashes_soon_after_another(crash_table(spark, folder, "units"), crash_table(spark, folder, "persons"))


def crash_report_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The eight classic reports under the headers that their readers know, as
    the files hold them: one row per field."""
    out = out_dir or run_folder(spark, "crash_report_lines")
    return batch.crash_report_lines(spark, folder, out, format="parquet")
