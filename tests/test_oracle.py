"""Jobs whose result SQL can state exactly, compared with that SQL in DuckDB."""

import pytest

from eventlane.plans import oracle
from eventlane.plans import queries as q

from compare import diff, duck, rows_of_duck, rows_of_spark

JOBS = sorted(oracle.statements())


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    df = getattr(q, name)(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(folder), oracle.statements()[name], df.columns)
    assert got == want, diff(got, want)
