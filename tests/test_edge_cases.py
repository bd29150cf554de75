from pyspark.sql import functions as F

from roadlens.operators import at_max, keep_top_values, latest_per_key, rank_slice, top_k
from roadlens.plans import coded, current, questions
from tests.builders import T0, person, rows_df, unit


def test_empty_tables_give_no_rows_except_the_count(spark):
    u = rows_df(spark, "units", [])
    p = rows_df(spark, "persons", [])
    c = rows_df(spark, "charges", [])
    assert coded.male_fatalities(p).count() == 0
    assert coded.parked_motorcycles(u).count() == 0
    assert coded.top_state_female_injuries(p).count() == 0
    assert coded.makes_by_casualties(u).count() == 0
    assert coded.top_body_ethnicity_pairs(u, p).count() == 0
    assert coded.alcohol_zips_by_injuries(u, p).count() == 0
    assert [tuple(r) for r in coded.insured_high_damage_crashes(u).collect()] == [(0,)]
    assert coded.commercial_speeding_makes(u, p, c).count() == 0
    assert [tuple(r) for r in questions.crashes_with_male_fatality(p).collect()] == [(0,)]


def test_deaths_are_summed_but_crashes_counted_once(spark):
    p = rows_df(spark, "persons", [
        person(1, 1, 1, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE", DEATH_CNT=1),
        person(1, 1, 2, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE", DEATH_CNT=1),
        person(1, 1, 3, PRSN_INJRY_SEV_ID="killed", PRSN_GNDR_ID="MALE", DEATH_CNT=1),
    ])
    assert [tuple(r) for r in coded.male_fatalities(p).collect()] == [("KILLED", "MALE", 2)]
    assert questions.crashes_with_male_fatality(p).first().n == 1


def test_parked_motorcycles_sum_unit_numbers(spark):
    u = rows_df(spark, "units", [
        unit(1, 2, UNIT_DESC_ID="MOTOR VEHICLE", VEH_PARKED_FL="Y", VEH_BODY_STYL_ID="MOTORCYCLE"),
        unit(2, 3, UNIT_DESC_ID="MOTOR VEHICLE", VEH_PARKED_FL="Y", VEH_BODY_STYL_ID="POLICE MOTORCYCLE"),
        unit(3, 1, UNIT_DESC_ID="MOTOR VEHICLE", VEH_PARKED_FL="N", VEH_BODY_STYL_ID="MOTORCYCLE"),
    ])
    assert coded.parked_motorcycles(u).first().unit_nbr_sum == 5
    assert questions.two_wheelers_in_crashes(u).first().n == 3


def test_tied_maximum_keeps_both_and_ignores_null_state(spark):
    p = rows_df(spark, "persons", [
        person(1, 1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="A", TOT_INJRY_CNT=2),
        person(2, 1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="B", TOT_INJRY_CNT=2),
        person(3, 1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID=None, TOT_INJRY_CNT=9),
        person(4, 1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="C", TOT_INJRY_CNT=None),
    ])
    got = sorted(tuple(r) for r in coded.top_state_female_injuries(p).collect())
    assert got == [("A", 2), ("B", 2)]


def test_null_addend_loses_the_unit_and_slices_are_short(spark):
    rows = [unit(i, 1, VEH_MAKE_ID=f"M{i:02d}", TOT_INJRY_CNT=i, DEATH_CNT=0) for i in range(1, 6)]
    rows.append(unit(99, 1, VEH_MAKE_ID="M99", TOT_INJRY_CNT=3, DEATH_CNT=None))
    u = rows_df(spark, "units", rows)
    got = [tuple(r) for r in coded.makes_by_casualties(u).collect()]
    # M99 sums to NULL and ranks last: position 6
    assert got == [("M01", 1), ("M99", None)]
    assert coded.makes_by_casualties(u.where("CRASH_ID < 5")).count() == 0


def test_unit_without_person_forms_a_null_ethnicity(spark):
    u = rows_df(spark, "units", [unit(1, 1, VEH_BODY_STYL_ID="VAN"), unit(2, 1, VEH_BODY_STYL_ID="VAN")])
    p = rows_df(spark, "persons", [
        person(1, 1, 1, PRSN_ETHNICITY_ID="G1"), person(1, 1, 2, PRSN_ETHNICITY_ID="G1"),
        person(2, 1, 1, PRSN_ETHNICITY_ID=None),
    ])
    got = sorted((tuple(r) for r in coded.top_body_ethnicity_pairs(u, p).collect()), key=str)
    assert got == [("VAN", "G1", 2), ("VAN", None, 1)]


def test_person_fan_out_counts_injuries_per_person(spark):
    factors = dict(VEH_BODY_STYL_ID="PASSENGER CAR", CONTRIB_FACTR_P1_ID="UNDER INFLUENCE - ALCOHOL")
    u = rows_df(spark, "units", [unit(1, 1, TOT_INJRY_CNT=2, **factors)])
    p = rows_df(spark, "persons", [person(1, 1, 1, DRVR_ZIP="01234"), person(1, 1, 2, DRVR_ZIP="01234")])
    assert [tuple(r) for r in coded.alcohol_zips_by_injuries(u, p).collect()] == [("01234", 4)]
    assert [tuple(r) for r in questions.alcohol_zips_by_crashes(u, p).collect()] == [("01234", 1)]


def test_damage_labels_parse_without_error(spark):
    base = dict(VEH_BODY_STYL_ID="SPORT UTILITY VEHICLE", VEH_DMAG_SCL_2_ID="NO DAMAGE",
                FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE")
    labels = ["LEVEL 4", "LEVEL 5", "LEVEL 10", "NA", None]
    u = rows_df(spark, "units", [unit(i, 1, VEH_DMAG_SCL_1_ID=lab, **base) for i, lab in enumerate(labels)])
    assert coded.insured_high_damage_crashes(u).first()[0] == 2


def test_null_crash_id_counts_as_one_value(spark):
    base = dict(VEH_BODY_STYL_ID="CAR", VEH_DMAG_SCL_1_ID="DAMAGED 6", VEH_DMAG_SCL_2_ID="NO DAMAGE",
                FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE")
    u = rows_df(spark, "units", [unit(1, 1, **base), unit(1, 2, **base), unit(None, 1, **base)])
    assert coded.insured_high_damage_crashes(u).first()[0] == 2


def test_charge_fan_out_and_null_state_taking_a_slot(spark):
    u = rows_df(spark, "units", [unit(c, 1, VEH_COLOR_ID="RED", VEH_MAKE_ID=f"MK{c % 3}") for c in range(1, 28)])
    persons = [person(c, 1, 1, DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC.", DRVR_LIC_STATE_ID=f"S{c:02d}")
               for c in range(1, 26)]
    persons += [person(26, 1, 1, DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC.", DRVR_LIC_STATE_ID=None),
                person(27, 1, 1, DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC.", DRVR_LIC_STATE_ID=None)]
    p = rows_df(spark, "persons", persons)
    charges = [{"CRASH_ID": c, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"} for c in range(1, 28)]
    charges.append({"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "UNSAFE SPEED"})
    c = rows_df(spark, "charges", charges)
    got = dict(tuple(r) for r in coded.commercial_speeding_makes(u, p, c).collect())
    # NULL state (2 rows) takes one of the 25 slots, so S01..S24 survive; S01 has two charges.
    assert sum(got.values()) == 25
    assert got["MK1"] == 9


def test_rank_helpers_break_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2), (None, 1), ("d", None)], "k string, m int")
    assert [tuple(r) for r in top_k(df, "m", "k", 3).collect()] == [("c", 2), ("a", 1), ("b", 1)]
    assert [tuple(r) for r in rank_slice(df, "m", "k", 4, 9).collect()] == [(None, 1), ("d", None)]
    assert sorted((str(r.k) for r in at_max(df.where("k IS NULL OR k <> 'c'"), "m").collect())) == ["None", "a", "b"]
    kept = keep_top_values(spark.createDataFrame([(None,), (None,), ("x",)], "v string"), "v", 1)
    assert kept.count() == 0


def test_latest_per_key_keeps_latest_arrival_and_collapses_repeats(spark):
    later = T0.replace(year=2022)
    u = rows_df(spark, "units", [
        unit(1, 1, DEATH_CNT=0, LOAD_TS=T0), unit(1, 1, DEATH_CNT=1, LOAD_TS=later),
        unit(1, 1, DEATH_CNT=1, LOAD_TS=later), unit(2, 1, DEATH_CNT=None),
        unit(2, None, DEATH_CNT=3),
    ])
    got = sorted(((r.CRASH_ID, r.UNIT_NBR, r.DEATH_CNT) for r in current.current_units(u).collect()), key=str)
    assert got == sorted([(1, 1, 1), (2, None, 3), (2, 1, None)], key=str)
    assert current.current_units(u).columns == u.columns
    same = latest_per_key(u.withColumn("x", F.lit(1)), ["CRASH_ID", "UNIT_NBR"], "LOAD_TS")
    assert same.count() == 3


def test_numbered_slice_gives_positions(spark):
    from roadlens.operators import numbered_slice

    df = spark.createDataFrame([(f"k{i}", i % 4) for i in range(10)], "k string, m int")
    got = [(r.k, r.m, r.position) for r in numbered_slice(df, "m", "k", 3, 5).collect()]
    want = [(r.k, r.m, i) for i, r in enumerate(rank_slice(df, "m", "k", 1, 5).collect(), start=1)][2:]
    assert sorted(got, key=lambda t: t[2]) == want
