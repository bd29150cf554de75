"""A batch of crash reports: load the tables once, run a list of analyses
and write each answer as a single-file tab-separated report.

Every analysis name and table binding is checked before the first report
is written, so a mistake in the list fails the job without leaving a
partly refreshed set of reports behind.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.operators.ranking import ranked_order
from roadlens.plans import coded
from roadlens.sources import load_crash_tables, read_report, report_fields, write_report

# Analyses a report batch can run, by name.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "male_fatalities": coded.male_fatalities,
    "parked_motorcycles": coded.parked_motorcycles,
    "top_state_female_injuries": coded.top_state_female_injuries,
    "makes_by_casualties": coded.makes_by_casualties,
    "top_body_ethnicity_pairs": coded.top_body_ethnicity_pairs,
    "alcohol_zips_by_injuries": coded.alcohol_zips_by_injuries,
    "insured_high_damage_crashes": coded.insured_high_damage_crashes,
    "commercial_speeding_makes": coded.commercial_speeding_makes,
}


@dataclass(frozen=True)
class Report:
    """One report of a batch: the analysis to run, which loaded table plays
    each of its DataFrame arguments, the name of the report folder, extra
    keyword arguments, and optionally the report's columns as pairs of
    (analysis column, header) to narrow and rename the result.  ``ranking``
    names the measure and then the keys that order the lines."""

    analysis: str
    bindings: Mapping[str, str]
    name: str
    kwargs: Mapping[str, object] = field(default_factory=dict)
    columns: Sequence[tuple[str, str]] | None = None
    ranking: Sequence[str] = ()


# The classic eight reports, in their usual order.
DEFAULT_REPORTS = (
    Report("male_fatalities", {"persons": "persons"}, "analytics_1"),
    Report("parked_motorcycles", {"units": "units"}, "analytics_2"),
    Report(
        "top_state_female_injuries", {"persons": "persons"}, "analytics_3", ranking=("injuries", "DRVR_LIC_STATE_ID")
    ),
    Report("makes_by_casualties", {"units": "units"}, "analytics_4", ranking=("casualties", "VEH_MAKE_ID")),
    Report(
        "top_body_ethnicity_pairs",
        {"units": "units", "persons": "persons"},
        "analytics_5",
        ranking=("n_rows", "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
    ),
    Report(
        "alcohol_zips_by_injuries",
        {"units": "units", "persons": "persons"},
        "analytics_6",
        ranking=("injuries", "DRVR_ZIP"),
    ),
    Report("insured_high_damage_crashes", {"units": "units"}, "analytics_7"),
    Report(
        "commercial_speeding_makes",
        {"units": "units", "persons": "persons", "charges": "charges"},
        "analytics_8",
        ranking=("n_charges", "VEH_MAKE_ID"),
    ),
)


# Headers of the long-standing report layout: per analysis, the columns kept
# and the header each is written under.
CLASSIC_HEADERS = {
    "male_fatalities": (
        ("PRSN_INJRY_SEV_ID", "PRSN_INJRY_SEV_ID"),
        ("PRSN_GNDR_ID", "PRSN_GNDR_ID"),
        ("deaths", "sum(DEATH_CNT)"),
    ),
    "parked_motorcycles": (
        ("UNIT_DESC_ID", "UNIT_DESC_ID"),
        ("VEH_PARKED_FL", "VEH_PARKED_FL"),
        ("VEH_BODY_STYL_ID_motor", "VEH_BODY_STYL_ID_motor"),
        ("unit_nbr_sum", "sum(UNIT_NBR)"),
    ),
    "top_state_female_injuries": (("DRVR_LIC_STATE_ID", "DRVR_LIC_STATE_ID"),),
    "makes_by_casualties": (("VEH_MAKE_ID", "VEH_MAKE_ID"),),
    "top_body_ethnicity_pairs": (("PRSN_ETHNICITY_ID", "PRSN_ETHNICITY_ID"),),
    "alcohol_zips_by_injuries": (("DRVR_ZIP", "DRVR_ZIP"),),
    "insured_high_damage_crashes": (("distinct_crash_ids_count", "distinct_crash_ids_count"),),
    "commercial_speeding_makes": (("VEH_MAKE_ID", "VEH_MAKE_ID"),),
}


def classic_layout(reports: Sequence[Report] = DEFAULT_REPORTS) -> tuple[Report, ...]:
    """The reports with the long-standing headers: each classic analysis
    narrowed to the columns that report has always carried."""
    return tuple(replace(r, columns=CLASSIC_HEADERS[r.analysis]) for r in reports)


def check_reports(
    reports: Sequence[Report], tables: Sequence[str], analyses: Mapping[str, Callable[..., DataFrame]] = ANALYSES
) -> None:
    """Raise ``ValueError`` for an unknown analysis, a binding to a missing
    table, a missing or unknown argument, or a repeated report name."""
    seen = set()
    for r in reports:
        if r.analysis not in analyses:
            raise ValueError(f"unknown analysis {r.analysis!r}")
        params = inspect.signature(analyses[r.analysis]).parameters
        frames = [n for n, p in params.items() if p.default is inspect.Parameter.empty]
        missing = set(frames) - set(r.bindings)
        unknown = set(r.bindings) - set(params)
        if missing or unknown:
            raise ValueError(f"{r.name}: bad bindings for {r.analysis}: missing {sorted(missing)}, unknown {sorted(unknown)}")
        absent = {t for t in r.bindings.values() if t not in tables}
        if absent:
            raise ValueError(f"{r.name}: no table named {sorted(absent)}")
        bad_kwargs = set(r.kwargs) - set(params)
        if bad_kwargs:
            raise ValueError(f"{r.name}: unknown arguments {sorted(bad_kwargs)}")
        if r.name in seen:
            raise ValueError(f"report name {r.name!r} used twice")
        seen.add(r.name)


def run_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    reports: Sequence[Report],
    out_dir: str,
    analyses: Mapping[str, Callable[..., DataFrame]] = ANALYSES,
) -> DataFrame:
    """Run each report over the loaded tables and write it to
    ``<out_dir>/<name>`` (replacing it).  Returns one row per report with
    the number of data rows read back from what was written."""
    check_reports(reports, list(tables), analyses)
    out_dir = out_dir.rstrip("/")
    results = []
    for r in reports:
        args = {role: tables[t] for role, t in r.bindings.items()}
        result = analyses[r.analysis](**args, **r.kwargs)
        columns = [(c, c) for c in result.columns] if r.columns is None else r.columns
        unknown = {*(c for c, _ in columns), *r.ranking} - set(result.columns)
        if unknown:
            raise ValueError(f"{r.name}: {r.analysis} has no columns {sorted(unknown)}")
        results.append((r.name, result, columns, r.ranking))
    counts = []
    for name, result, columns, ranking in results:
        path = f"{out_dir}/{name}"
        order = ranked_order(ranking[0], ranking[1:]) if ranking else ()
        write_report(result, path, order=order, columns=[F.col(c).alias(h) for c, h in columns])
        as_text = StructType([StructField(h, StringType()) for _, h in columns])
        counts.append(
            read_report(spark, path, as_text).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("n_rows"))
        )
    return reduce(DataFrame.unionByName, counts)


def crash_report_batch(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    reports: Sequence[Report] = DEFAULT_REPORTS,
    files: Mapping[str, str] | None = None,
    format: str = "csv",
    **options: str,
) -> DataFrame:
    """Load the crash tables the reports bind from ``in_dir`` (by default
    ``<table>.csv`` with a header line) and run the batch into
    ``out_dir``."""
    needed = sorted({t for r in reports for t in r.bindings.values()})
    if files is None:
        files = {t: f"{t}.{format}" for t in needed}
    check_reports(reports, list(files))
    tables = load_crash_tables(spark, in_dir, {t: files[t] for t in needed}, format, **options)
    return run_reports(spark, tables, reports, out_dir)


def crash_report_lines(
    spark: SparkSession, in_dir: str, out_dir: str, reports: Sequence[Report] | None = None, **options
) -> DataFrame:
    """Run the batch in its long-standing layout (or with these ``reports``) and
    return every field of the files it wrote, by line and column."""
    reports = classic_layout() if reports is None else reports
    crash_report_batch(spark, in_dir, out_dir, reports, **options)
    return reduce(DataFrame.unionByName, (report_fields(spark, f"{out_dir.rstrip('/')}/{r.name}", r.name) for r in reports))


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql.strip()}))"


# Data rows of each default report: the row count of its analysis.
CRASH_REPORT_BATCH_SQL = " UNION ALL ".join(
    f"SELECT '{r.name}' AS report, {_count_of(getattr(coded, r.analysis.upper() + '_SQL'))} AS n_rows"
    for r in DEFAULT_REPORTS
)


def _fields_sql(report: Report) -> str:
    """The header and the ranked lines of one report, field by field."""
    sql = getattr(coded, report.analysis.upper() + "_SQL").strip()
    order = ", ".join(
        f'{c} {"ASC" if i else "DESC"} NULLS LAST' for i, c in enumerate(report.ranking)
    )
    line = f"CAST(row_number() OVER ({'ORDER BY ' + order if order else ''}) AS INTEGER)"
    return " UNION ALL ".join(
        f"SELECT '{report.name}' AS report, 0 AS line_nbr, {i} AS column_nbr, '{header}' AS value "
        f"UNION ALL SELECT '{report.name}', {line}, {i}, CAST({column} AS VARCHAR) FROM ({sql})"
        for i, (column, header) in enumerate(report.columns, 1)
    )


CRASH_REPORT_LINES_SQL = " UNION ALL ".join(_fields_sql(r) for r in classic_layout())
