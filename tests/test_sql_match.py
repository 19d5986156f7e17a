"""Every query with DuckDB SQL returns the same rows as that SQL at sf0.01."""

import pytest
from compare import diff, duck, rows

from citypulse.plans import queries
from citypulse.plans import sql

ORDERED = {"sensor_series"}


@pytest.mark.parametrize("name", sql.available())
def test_query_matches_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    rel = duck(sf001).sql(sql.load(name))
    got = rows(df.collect(), ordered=name in ORDERED)
    expected = rows(rel.fetchall(), ordered=name in ORDERED)
    assert df.columns == rel.columns
    assert got == expected, diff(got, expected)
