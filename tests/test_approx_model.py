from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.plans import approx
from roadlens.functions import normal_text
from tests.oracle import duckdb_rows


def test_distinct_crashes_by_zip_within_bounds(spark, sf001):
    est = {r.DRVR_ZIP: r.n_crashes_est for r in jobs.approx_distinct_crashes_by_zip(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) FROM persons WHERE DRVR_ZIP IS NOT NULL GROUP BY 1",
    )
    exact = dict(exact)
    assert set(est) == set(exact)
    errs = [abs(est[z] - n) / n for z, n in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_report_lag_quantiles_within_rank_error(spark, sf001):
    got = {r.year: r for r in jobs.approx_report_lag_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        """WITH k AS (SELECT CRASH_ID, UNIT_NBR, min(LOAD_TS) AS l FROM units GROUP BY 1, 2),
        f AS (SELECT k.CRASH_ID, k.UNIT_NBR, k.l, min(u.CRASH_TS) AS c FROM k JOIN units u
              ON u.CRASH_ID = k.CRASH_ID AND u.UNIT_NBR = k.UNIT_NBR AND u.LOAD_TS = k.l GROUP BY 1, 2, 3)
        SELECT year(make_timestamp(epoch_us(c))) AS y,
               list(CAST(epoch_us(l) - epoch_us(c) AS DOUBLE) / 3600000000 ORDER BY 1) FROM f GROUP BY 1""",
    )
    assert set(got) == {y for y, _ in rows}
    for year, lags in rows:
        lags = sorted(lags)
        n = len(lags)
        r = got[year]
        assert r.n_units == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-9]
            assert ranks, (year, q, v)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_top_charges_are_the_exact_top(spark, sf001):
    got = approx.approx_top_charges(spark.read.parquet(f"{sf001}/charges.parquet")).collect()
    exact = (
        spark.read.parquet(f"{sf001}/charges.parquet")
        .where(F.col("CHARGE").isNotNull())
        .groupBy(normal_text("CHARGE").alias("t"))
        .count()
        .orderBy(F.desc("count"), "t")
        .limit(20)
        .collect()
    )
    assert [(r.charge_norm, r.n_est) for r in got] == [(r.t, r["count"]) for r in exact]


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_severity_model_holdout_auc(spark, sf001, tmp_path):
    scored = jobs.severity_risk_model(spark, sf001, str(tmp_path / "model"))
    persons = spark.read.parquet(f"{sf001}/persons.parquet")
    labels = (
        persons.where(F.col("PRSN_INJRY_SEV_ID").isNotNull() & ~F.col("PRSN_INJRY_SEV_ID").isin("UNKNOWN", "NA"))
        .groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
        .agg(F.max((F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("int")).alias("y"))
    )
    rows = scored.join(labels, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]).collect()
    assert scored.count() == len(rows) == scored.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count()
    assert all(r.CRASH_ID % 5 == 0 and 0.0 <= r.p_killed <= 1.0 for r in rows)
    assert _auc([(r.p_killed, r.y) for r in rows]) >= 0.65
    assert (tmp_path / "model" / "stages").is_dir()
