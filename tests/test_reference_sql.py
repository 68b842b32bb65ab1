"""Every query with reference SQL returns what the SQL states, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from barwise import jobs
from barwise.sql import reference_queries
from frames import diff_rows, duck

NAMES = sorted(reference_queries())


@pytest.fixture(scope="module")
def sql():
    return reference_queries()


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_sql(spark, odd_dir, sql, name):
    got = getattr(jobs, name)(spark, odd_dir).toPandas()
    want = duck(odd_dir).execute(sql[name]).df()
    assert diff_rows(got, want) == []
