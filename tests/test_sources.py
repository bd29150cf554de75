import os

import pytest
from pyspark.sql.utils import AnalysisException

from roadlens import jobs, sources
from roadlens.plans import batch
from roadlens.sources import tables, validate
from tests.builders import person, rows_df


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_load_casts_known_columns_by_name(spark, tmp_path):
    # Made-up rows; columns in an unusual order plus an unknown column.
    _write_text(
        str(tmp_path / "Units.csv"),
        "EXTRA,UNIT_NBR,VEH_MAKE_ID,CRASH_ID,DEATH_CNT,CRASH_TS\n"
        "x,1,NA,10000001,2,2021-01-02T03:04:05.123456Z\n"
        "y,2, NISSAN ,10000001,oops,\n",
    )
    _write_text(str(tmp_path / "Person.csv"), "CRASH_ID,UNIT_NBR,PRSN_NBR,DRVR_ZIP\n10000001,1,1,01234\n")
    _write_text(str(tmp_path / "Empty.csv"), "")
    loaded = sources.load_crash_tables(
        spark, str(tmp_path), {"units": "Units.csv", "persons": "Person.csv", "damages": "Empty.csv"}, format="csv"
    )
    u = loaded["units"]
    types = dict(u.dtypes)
    assert types["CRASH_ID"] == "bigint" and types["UNIT_NBR"] == "int" and types["EXTRA"] == "string"
    assert types["CRASH_TS"] == "timestamp"
    rows = sorted(u.collect(), key=lambda r: r.UNIT_NBR)
    assert rows[0].VEH_MAKE_ID == "NA" and rows[0].DEATH_CNT == 2 and rows[0].CRASH_TS is not None
    assert rows[1].VEH_MAKE_ID == " NISSAN " and rows[1].DEATH_CNT is None and rows[1].CRASH_TS is None
    assert loaded["persons"].first().DRVR_ZIP == "01234"
    report = {r.table_name: (r.n_rows, r.n_columns) for r in sources.table_load_report(loaded).collect()}
    assert report == {"units": (2, 6), "persons": (1, 4), "damages": (0, 0)}


def test_missing_file_fails_the_load(spark, tmp_path):
    with pytest.raises(AnalysisException):
        sources.load_crash_tables(spark, str(tmp_path), {"units": "nope.csv"}, format="csv")


def test_capped_read_keeps_a_sub_multiset(spark, sf001):
    full = jobs.capped_table_read(spark, sf001)
    assert jobs.capped_table_read(spark, sf001, 0).count() == full.count()
    some = jobs.capped_table_read(spark, sf001, 7)
    assert some.count() == 7
    assert some.exceptAll(full).count() == 0
    with pytest.raises(ValueError):
        sources.cap_rows(full, -1)


ODD_TEXT = [
    # Made-up text that stresses delimited formats.
    None, "", " padded ", "tab\there", "line\nbreak", 'quote "x"', "Ünïcode – ✓", "\\N", "\\\\N", "\\N\n", "a,b",
]


def test_report_roundtrip_keeps_null_row_and_text(spark, tmp_path):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT], "PRSN_ETHNICITY_ID string")
    path = str(tmp_path / "report")
    os.makedirs(path)
    _write_text(path + "/stale.csv", "old\n")
    back = sources.report_roundtrip(spark, df, path)
    assert sorted(map(str, (r[0] for r in back.collect()))) == sorted(map(str, (r[0] for r in df.collect())))
    data_files = [f for f in os.listdir(path) if not f.startswith((".", "_"))]
    assert len(data_files) == 1 and data_files[0].endswith(".csv")
    with open(os.path.join(path, data_files[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "PRSN_ETHNICITY_ID"


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_format_roundtrip_is_exact(spark, tmp_path, fmt):
    rows = [{"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": None if i == 3 else 2, "CHARGE": t,
             "CITATION_NBR": "CT00000000001"} for i, t in enumerate(ODD_TEXT)]
    rows += [rows[1], rows[2]]
    df = rows_df(spark, "charges", rows)
    back = sources.format_roundtrip(spark, df, str(tmp_path / fmt), fmt)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_typed_load_quarantines_bad_rows(spark, tmp_path):
    # Made-up raw text rows, some deliberately broken.
    units = spark.createDataFrame(
        [("1", "1", "0", "2"), (" 2 ", "1", None, None), (None, "1", "0", "0"), ("3", "x", "0", "0"),
         ("4", "1", "-1", "0"), ("5", "1", "1.5", "0"), ("6", "1", "0", "abc")],
        "CRASH_ID string, UNIT_NBR string, TOT_INJRY_CNT string, DEATH_CNT string",
    )
    charges = spark.createDataFrame([("1", "1", None, "SPEED")], "CRASH_ID string, UNIT_NBR string, PRSN_NBR string, CHARGE string")
    out = str(tmp_path / "typed")
    counts = {r.table_name: (r.n_good, r.n_bad) for r in sources.typed_load(spark, {"units": units, "charges": charges}, out).collect()}
    assert counts == {"units": (2, 5), "charges": (0, 1)}
    bad = {r.CRASH_ID: r.failed_column for r in spark.read.parquet(f"{out}/quarantine/units").collect()}
    assert bad == {None: "CRASH_ID", "3": "UNIT_NBR", "4": "TOT_INJRY_CNT", "5": "TOT_INJRY_CNT", "6": "DEATH_CNT"}
    clean = spark.read.parquet(f"{out}/clean/units")
    assert dict(clean.dtypes)["CRASH_ID"] == "bigint"
    assert sorted(r.CRASH_ID for r in clean.collect()) == [1, 2]
    assert spark.read.parquet(f"{out}/quarantine/charges").first().failed_column == "PRSN_NBR"


def test_report_batch_checks_everything_before_writing(spark, sf001, tmp_path):
    out = tmp_path / "reports"
    bad = list(batch.DEFAULT_REPORTS) + [batch.Report("no_such_analysis", {"units": "units"}, "x")]
    with pytest.raises(ValueError):
        batch.crash_report_batch(spark, sf001, str(out), bad, format="parquet")
    wrong_binding = [batch.Report("male_fatalities", {"units": "persons"}, "r1")]
    with pytest.raises(ValueError):
        batch.crash_report_batch(spark, sf001, str(out), wrong_binding, format="parquet")
    assert not out.exists()


def test_report_batch_writes_one_tsv_per_report(spark, sf001, tmp_path):
    out = tmp_path / "reports"
    counts = {r.report: r.n_rows for r in jobs.crash_report_batch(spark, sf001, str(out)).collect()}
    assert sorted(counts) == [f"analytics_{i}" for i in range(1, 9)]
    assert counts["analytics_4"] == 11 and counts["analytics_7"] == 1
    for name in counts:
        files = [f for f in os.listdir(out / name) if f.endswith(".csv")]
        assert len(files) == 1
    with open(out / "analytics_4" / [f for f in os.listdir(out / "analytics_4") if f.endswith(".csv")][0]) as fh:
        assert fh.readline().rstrip("\n").split("\t") == ["VEH_MAKE_ID", "casualties"]


def test_partitioned_export_replaces_earlier_export(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    first = sorted(map(tuple, jobs.partitioned_units_export(spark, sf001, out).collect()))
    second = sorted(map(tuple, jobs.partitioned_units_export(spark, sf001, out).collect()))
    assert first == second
    back = spark.read.parquet(out).drop("year", "month")
    cur = jobs.current_units(spark, sf001)
    assert back.count() == cur.count() and back.exceptAll(cur.select(*back.columns)).count() == 0


def test_person_extract_is_partitioned_by_year(spark, sf001, tmp_path):
    out = tmp_path / "extract"
    df = jobs.person_crash_extract(spark, sf001, str(out))
    assert any(p.startswith("crash_year=") for p in os.listdir(out))
    assert df.count() == df.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count()


def test_validate_table_types(spark):
    p = rows_df(spark, "persons", [person(1, 1, 1, PRSN_AGE=33)])
    good, bad = validate.validate_table(validate.as_text(p), "persons")
    assert bad.count() == 0 and dict(good.dtypes)["PRSN_AGE"] == "int"
    assert good.first().PRSN_AGE == 33


def test_preview_shows_a_few_rows_per_table(spark, sf001):
    loaded = sources.load_crash_tables(
        spark, sf001, {"units": "units.parquet", "damages": "damages.parquet"}, format="parquet"
    )
    rows = sources.preview(loaded, 3).collect()
    assert sorted(r.table_name for r in rows) == ["damages"] * 3 + ["units"] * 3
    assert all(r.row.startswith("{") for r in rows)


def test_report_batch_reads_csv_extracts(spark, sf001, tmp_path):
    extract = tmp_path / "extract"
    for t in ("units", "persons", "charges"):
        # A plain extract: header line, NULL as an empty field, spaces kept.
        (spark.read.parquet(f"{sf001}/{t}.parquet").write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(extract / f"{t}.csv")))
    batch.crash_report_batch(spark, str(extract), str(tmp_path / "r"))
    jobs.crash_report_batch(spark, sf001, str(tmp_path / "p"))
    for r in batch.DEFAULT_REPORTS:
        from_csv = sources.read_report(spark, str(tmp_path / "r" / r.name)).collect()
        from_parquet = sources.read_report(spark, str(tmp_path / "p" / r.name)).collect()
        assert sorted(map(tuple, from_csv), key=str) == sorted(map(tuple, from_parquet), key=str), r.name


def test_classic_layout_writes_the_long_standing_headers(spark, sf001, tmp_path):
    out = tmp_path / "classic"
    counts = {r.report: r.n_rows for r in batch.crash_report_batch(
        spark, sf001, str(out), batch.classic_layout(), format="parquet").collect()}
    plain = {r.report: r.n_rows for r in jobs.crash_report_batch(spark, sf001, str(tmp_path / "plain")).collect()}
    assert counts == plain
    headers = {}
    for name in counts:
        part = [f for f in os.listdir(out / name) if f.endswith(".csv")][0]
        with open(out / name / part, encoding="utf-8") as fh:
            headers[name] = fh.readline().rstrip("\n").split("\t")
    assert headers["analytics_1"] == ["PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID", "sum(DEATH_CNT)"]
    assert headers["analytics_2"][-1] == "sum(UNIT_NBR)"
    assert headers["analytics_5"] == ["PRSN_ETHNICITY_ID"]


def test_layout_naming_a_missing_column_fails_before_writing(spark, sf001, tmp_path):
    bad = [batch.Report("male_fatalities", {"persons": "persons"}, "r1", columns=(("nope", "x"),))]
    with pytest.raises(ValueError):
        batch.crash_report_batch(spark, sf001, str(tmp_path / "r"), bad, format="parquet")
    assert not (tmp_path / "r").exists()


def test_quoted_text_loads_whole(spark, tmp_path):
    # Made-up charges with every kind of quoting that extracts use.
    notes = ['he said ""stop"", then left', "two\nlines", "a, b"]
    lines = [f'{i},1,1,"{note}",CT0' for i, note in enumerate(notes)]
    path = tmp_path / "charges.csv"
    path.write_text("CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR\n" + "\n".join(lines) + "\n")
    for read in (tables.read_table(spark, str(path)), tables.read_crash_table(spark, str(path), "charges")):
        assert [r.CHARGE for r in read.orderBy("CRASH_ID").collect()] == [n.replace('""', '"') for n in notes]
