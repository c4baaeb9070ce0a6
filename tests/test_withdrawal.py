"""Sales files taken out of the stored sales and put back."""

import tempfile

import pytest

from compare import assert_same_rows
from shelfwise.operators import joins_sql
from shelfwise.plans import landing_jobs as jobs


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_report_matches_plain_sql(spark, request, which):
    root = request.getfixturevalue(which)
    for _ in range(2):
        assert_same_rows(jobs.withdraw_incomplete_drops(spark, root), root, joins_sql.WITHDRAW_INCOMPLETE_DROPS_SQL)
