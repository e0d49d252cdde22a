"""Every job with reference SQL returns the same rows as the SQL, on the
regular tables and on the small copy with nulls, repeated rows and keys."""

import pytest

from adledger.plans.reference_sql import JOBS, SQL_BY_RESULT
from tests.compare import assert_same

NAMES = sorted(SQL_BY_RESULT)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, SQL_BY_RESULT[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, SQL_BY_RESULT[name])


# Failed Snapchat stats responses occur only in the largest folder, so the
# error report is also compared there.
@pytest.mark.parametrize("name", ["snapchat_stats_errors"])
def test_matches_sql_where_errors_occur(spark, sf01, name):
    assert_same(JOBS[name](spark, sf01), sf01, SQL_BY_RESULT[name])
