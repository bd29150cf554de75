"""Answers do not depend on row order or partitioning of the input."""

import pytest
from pyspark.sql import functions as F

from roadlens.plans import charges, coded, crashes, current, licences, questions, timeline

CASES = [
    ("makes_by_casualties", lambda t: coded.makes_by_casualties(t["units"])),
    ("commercial_speeding_makes", lambda t: coded.commercial_speeding_makes(t["units"], t["persons"], t["charges"])),
    ("top_body_ethnicity_pairs", lambda t: coded.top_body_ethnicity_pairs(t["units"], t["persons"])),
    ("licensed_speeding_makes", lambda t: questions.licensed_speeding_makes(t["units"], t["persons"], t["charges"])),
    ("current_units", lambda t: current.current_units(t["units"])),
    ("crash_summary", lambda t: crashes.crash_summary(t["units"], t["persons"])),
    ("top_charges_per_licence_state", lambda t: charges.top_charges_per_licence_state(t["charges"], t["persons"])),
    ("make_rank_by_year", lambda t: licences.make_rank_by_year(t["units"])),
    ("report_lag_by_month", lambda t: timeline.report_lag_by_month(t["units"])),
]


def _tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("units", "persons", "charges")}


@pytest.mark.parametrize("name,run", CASES, ids=[c[0] for c in CASES])
def test_shuffled_and_repartitioned_input_gives_the_same_answer(spark, odd_dir, name, run):
    tables = _tables(spark, odd_dir)
    shuffled = {t: df.orderBy(F.rand(7)).repartition(5) for t, df in tables.items()}
    base = sorted(map(tuple, run(tables).collect()), key=str)
    other = sorted(map(tuple, run(shuffled).collect()), key=str)
    assert base == other
