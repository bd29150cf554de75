"""Laws of the analyses over versions of units, factors and published persons.
All rows are made up for the tests."""

import datetime as dt
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadlens.plans import factors, history, release
from tests.builders import T0, person, rows_df, unit


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def later(days):
    return T0 + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def units(spark):
    rows = [unit(c, n, LOAD_TS=later(c * 7 + n), DEATH_CNT=n % 2) for c in range(1, 12) for n in range(1, 4)]
    rows += [unit(1, 1, LOAD_TS=later(d / 4), DEATH_CNT=d % 3) for d in range(60, 200)]  # re-sent again and again
    rows += [unit(2, 1, LOAD_TS=later(50), VEH_MAKE_ID=m, DEATH_CNT=d) for m, d in (("a", 9), ("B", 1), (None, 3), ("a", None))]
    return rows_df(spark, "units", rows + rows[:9]).repartition(5).cache()


@pytest.fixture(scope="module")
def stored(units, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history") / "units")
    history.store_history(units, path)
    return path


@pytest.mark.parametrize("days", [0, 8, 15.5, 30, 50, 400])
def test_stored_history_gives_every_earlier_state(spark, units, stored, days):
    arrived = units.where(F.col("LOAD_TS") <= F.lit(later(days)))
    assert same(history.units_known_at(spark, stored, later(days)), history.current_units_ties(arrived))


def test_open_versions_are_the_current_units(spark, units, stored):
    latest = history.read_history(spark, stored).where("valid_to IS NULL").drop("valid_to")
    assert same(latest, history.current_units_ties(units))
    assert latest.where("CRASH_ID = 2 AND UNIT_NBR = 1").first().DEATH_CNT == 9


def test_whole_versions_are_shuffled_once(spark):
    plan = history.unit_versions(rows_df(spark, "units", [unit(1, 1)]))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    inputs = re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: (.*)$", plan, re.M)
    assert sum("VEH_MAKE_ID#" in x for x in inputs) == 1 and not any("row#" in x for x in inputs)


def test_changes_bring_an_earlier_state_up_to_date(spark, units, stored):
    since, until = later(15), later(45)
    before, after = (history.units_known_at(spark, stored, at) for at in (since, until))
    changes = history.units_changed_between(units, since, until)
    removed, added = (changes.where(F.col("change") == kind).drop("change") for kind in ("removed", "added"))
    assert not removed.isEmpty() and same(before.exceptAll(removed).unionAll(added), after)
    assert same(history.units_changed_between(units, until, since).where("change = 'added'").drop("change"), removed)


def test_combinations_equal_brute_force_with_a_crash_of_thirty_factors(spark):
    crashes = {c: {f"F{(c * k) % 7}" for k in range(1, 5)} for c in range(1, 60)}
    crashes[60] = {f"F{k}" for k in range(30)}
    crashes[61] = set()
    rows = [
        unit(c, n, CONTRIB_FACTR_1_ID=f" {f.lower()}", CONTRIB_FACTR_2_ID="NA", DEATH_CNT=int(c % 3 == 0 and n == 1))
        for c, named in crashes.items() for n, f in enumerate(sorted(named) or ["none"], 1)
    ]
    found = Counter(s for named in crashes.values() for k in range(2, 8) for s in combinations(sorted(named & {f"F{i}" for i in range(7)}), k))
    expected = {" + ".join(s): n for s, n in found.items() if n * 20 >= len(crashes)}
    out = factors.factor_combinations(rows_df(spark, "units", rows), one_in=20).collect()
    assert {r.factors: r.n_crashes for r in out} == expected and len(out) == len(expected) > 20
    for r in out:
        having = [c for c, named in crashes.items() if set(r.factors.split(" + ")) <= named]
        assert r.n_fatal == sum(c % 3 == 0 for c in having)
    assert factors.factor_combinations(rows_df(spark, "units", [])).count() == 0


def test_release_withholds_step_by_step(spark, monkeypatch):
    monkeypatch.setattr(release, "TOGETHER", 7)
    groups = [("75001", "GROUP A", 30, 12), ("76001", "GROUP A", 30, 6), ("77001", "GROUP A", 30, 5),
              ("78001", "GROUP B", 30, 4), ("78001", "GROUP C", 30, 7), ("79001", "GROUP A", 80, 9)]
    rows = [
        person(1, g, n, DRVR_ZIP=z, PRSN_ETHNICITY_ID=e, PRSN_AGE=a, PRSN_INJRY_SEV_ID="KILLED" if n == 1 else None)
        for g, (z, e, a, count) in enumerate(groups) for n in range(count)
    ]
    out = release.public_person_release(rows_df(spark, "persons", rows + rows[:5]), rows_df(spark, "units", [unit(1, 1)]))
    counted = Counter((r.level, r.zip3, r.PRSN_ETHNICITY_ID, r.age_band, r.crash_year) for r in out.collect())
    assert counted == {(1, "750", "GROUP A", 30, 2021): 12, (2, None, "GROUP A", 30, 2021): 11, (3, None, None, 30, 2021): 11}
    assert out.where("PRSN_INJRY_SEV_ID = 'KILLED'").count() == 5
