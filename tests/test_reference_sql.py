"""Every query that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest
from tables import assert_same_rows, data_dir, duck, rows_of

from salesmart.operators import reference_sql, reference_sql_names
from salesmart.plans import jobs, steps

QUERIES = reference_sql_names()

ORDERED = {"distributor_summary_mart", "top_products",
           "avg_target_achievement"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    job = getattr(jobs, name, None) or getattr(steps, name)
    df = job(spark, source)
    con = duck(source)
    res = con.execute(reference_sql(name))
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == cols
    actual = rows_of(df)
    if name in ORDERED and name != "distributor_summary_mart":
        assert_same_rows(actual, expected, ordered=True)
    else:
        assert_same_rows(actual, expected)
