"""Constraint checks against their plain SQL."""

import pytest

from shopstar import jobs
from shopstar.sql import checks
from tests.support import assert_same, data_dir

CASES = [
    ("check_primary_key", checks.CHECK_PRIMARY_KEY),
    ("check_foreign_key", checks.CHECK_FOREIGN_KEY),
    ("check_not_null", checks.CHECK_NOT_NULL),
    ("check_domain", checks.CHECK_DOMAIN),
    ("quarantine_raw_rows", checks.QUARANTINE_RAW_ROWS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, statement):
    source = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, source), source, statement)
