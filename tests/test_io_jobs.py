import pytest

from roadlens import jobs
from roadlens.plans import batch, exports
from roadlens.sources import reports, tables, validate, writers
from tests.oracle import assert_same_rows

CASES = [
    ("crash_table_load", tables.CRASH_TABLE_LOAD_SQL),
    ("typed_crash_load", validate.TYPED_CRASH_LOAD_SQL),
    ("capped_table_read", tables.CAPPED_TABLE_READ_SQL),
    ("report_tsv_roundtrip", reports.REPORT_TSV_ROUNDTRIP_SQL),
    ("format_roundtrip", writers.FORMAT_ROUNDTRIP_SQL),
    ("crash_report_batch", batch.CRASH_REPORT_BATCH_SQL),
    ("person_crash_extract", exports.PERSON_CRASH_EXTRACT_SQL),
    ("partitioned_units_export", exports.PARTITIONED_UNITS_EXPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_io_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)
