"""One key holding most of the rows: answers stay exact, and the joins that
multiply rows work on per-key counts instead of the product of rows."""

import datetime as dt

from roadlens.plans import coded, current
from tests.builders import T0, person, rows_df, unit

HOT = 400


def join_output_rows(df) -> list[int]:
    """Rows produced by each join of an executed query, from its metrics."""
    found = []

    def walk(node):
        if "Join" in node.nodeName() and node.metrics().contains("numOutputRows"):
            found.append(node.metrics().apply("numOutputRows").value())
        kids = node.children()
        for i in range(kids.size()):
            walk(kids.apply(i))
        if node.nodeName().endswith("QueryStage"):
            walk(node.plan())

    plan = df._jdf.queryExecution().executedPlan()
    walk(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    return found


def test_hot_unit_key_fan_out_is_counted_exactly(spark):
    # Made-up rows: one unit key repeated HOT times on both sides.
    units = rows_df(spark, "units", [unit(1, 1, VEH_BODY_STYL_ID="VAN", LOAD_TS=T0 + dt.timedelta(seconds=i))
                                     for i in range(HOT)] + [unit(2, 1, VEH_BODY_STYL_ID="CAR")])
    persons = rows_df(spark, "persons", [person(1, 1, i % 3 + 1, PRSN_ETHNICITY_ID="G") for i in range(HOT)])
    result = coded.top_body_ethnicity_pairs(units, persons)
    got = {(r.VEH_BODY_STYL_ID, r.PRSN_ETHNICITY_ID): r.n_rows for r in result.collect()}
    assert got == {("VAN", "G"): HOT * HOT, ("CAR", None): 1}
    # The join sees one row per key and label, never the HOT * HOT product.
    rows = join_output_rows(result)
    assert rows and max(rows) <= 10


def test_hot_person_key_charges_are_counted_exactly(spark):
    units = rows_df(spark, "units", [unit(1, 1, VEH_COLOR_ID="RED", VEH_MAKE_ID="M")] * 3)
    persons = rows_df(spark, "persons", [person(1, 1, 1, DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC.",
                                                DRVR_LIC_STATE_ID="S")] * HOT)
    charges = rows_df(spark, "charges", [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"}] * HOT)
    result = coded.commercial_speeding_makes(units, persons, charges)
    assert [tuple(r) for r in result.collect()] == [("M", 3 * HOT * HOT)]
    # No join multiplies rows: the largest is a semi join filtering the HOT
    # raw person rows, far from the 3 * HOT * HOT rows a plain join makes.
    rows = join_output_rows(result)
    assert rows and max(rows) <= HOT


def test_hot_key_latest_version(spark):
    rows = [unit(1, 1, DEATH_CNT=i % 7, LOAD_TS=T0 + dt.timedelta(minutes=i % 50)) for i in range(5 * HOT)]
    got = current.current_units(rows_df(spark, "units", rows + [unit(2, 2, DEATH_CNT=1)]), ("DEATH_CNT", "LOAD_TS"))
    by_key = {(r.CRASH_ID, r.UNIT_NBR): (r.DEATH_CNT, r.LOAD_TS) for r in got.collect()}
    latest = max(i % 50 for i in range(5 * HOT))
    deaths = max(i % 7 for i in range(5 * HOT) if i % 50 == latest)
    assert by_key[(1, 1)][0] == deaths and len(by_key) == 2


def test_hot_key_alcohol_zips_and_ethnicity_per_style(spark):
    from roadlens.plans import questions

    car = dict(VEH_BODY_STYL_ID="PASSENGER CAR", CONTRIB_FACTR_1_ID="UNDER INFLUENCE - ALCOHOL", TOT_INJRY_CNT=2)
    units = rows_df(spark, "units", [unit(1, 1, LOAD_TS=T0 + dt.timedelta(seconds=i), **car) for i in range(HOT)])
    persons = rows_df(spark, "persons", [person(1, 1, 1, DRVR_ZIP="01234", PRSN_ETHNICITY_ID="G")] * HOT)
    injuries = coded.alcohol_zips_by_injuries(units, persons)
    assert [tuple(r) for r in injuries.collect()] == [("01234", 2 * HOT * HOT)]
    assert max(join_output_rows(injuries)) <= HOT
    styles = questions.top_ethnicity_per_body_style(units, persons)
    assert [tuple(r) for r in styles.collect()] == [("PASSENGER CAR", "G", HOT * HOT)]
    assert max(join_output_rows(styles)) <= HOT
