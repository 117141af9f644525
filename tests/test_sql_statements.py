"""Each job against an independent DuckDB statement of its result, on the
shared test tables and on the odd copy with nulls and repeated keys."""

import pytest

from shopstar import jobs
from shopstar.operators import sql

from comparing import assert_same_rows, data_dir, duck, duck_rows, rows_of

NAMES = sql.names()
# Results that are allowed to be empty on some test folder.
MAY_BE_EMPTY = {"primary_key_violations"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql_statement(spark, name, folder):
    root = data_dir(folder)
    actual = rows_of(getattr(jobs, name)(spark, root))
    expected = duck_rows(duck(root), sql.load(name))
    if name not in MAY_BE_EMPTY:
        assert sum(expected.values()) > 0, f"{name} is empty on {folder}; the comparison proves nothing"
    assert_same_rows(actual, expected, f"{name} on {folder}")


def test_every_statement_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, n)]
    assert not missing
