"""Comparing loads, profiling their columns and checking them with a caller's own rules."""

from __future__ import annotations

import pytest

from salesmart.operators.history import COLUMNS, load_change_log
from salesmart.operators.profile import column_profile
from salesmart.operators.quality import Check, run_checks
from salesmart.sources.raw import RAW_SCHEMAS


def _load(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], RAW_SCHEMAS["raw_transactions"])


def test_change_log(spark):
    same = {"transaction_id": "a", "quantity": 1}
    before = _load(spark, same, same, {"transaction_id": "b"}, {"transaction_id": "c", "notes": "x"}, {"quantity": 5})
    after = _load(spark, same, {"transaction_id": "c", "notes": "X", "quantity": 0}, {"transaction_id": "d"})
    found = {tuple(r[:2]): r[2] for r in load_change_log(before, after).collect()}
    assert found == {("b", "removed"): None, ("c", "changed"): ["quantity", "notes"], ("d", "added"): None}
    assert load_change_log(before, before).count() == 0


def test_column_profile(spark):
    rows = [(1.5, ""), (float("nan"), " é"), (-0.0, None), (0.0, "é")]
    found = {r.column_name: r for r in column_profile({"t": spark.createDataFrame(rows, "n double, s string")}).collect()}
    n, s = found["n"], found["s"]
    assert (n.row_count, n.null_count, n.distinct_count, n.min_number, n.max_number) == (4, 0, 3, 0, 1.5)
    assert (s.null_count, s.distinct_count, s.max_length, s.padded_count, s.min_number) == (1, 3, 2, 1, None)


def test_callers_rules(spark):
    tables = {"t": spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long"), "p": spark.createDataFrame([(2,)], "k long")}
    rules = [
        Check("t", "k", "unique"),
        Check("t", "k", "not_null"),
        Check("t", "k", "accepted_values", (1, 2)),
        Check("t", "k", "relationships", parent=("p", "k")),
    ]
    assert [r.failures for r in run_checks(tables, rules).collect()] == [1, 1, 0, 2]
    for wrong in (Check("u", "k", "unique"), Check("t", "x", "unique"), Check("t", "k", "odd")):
        with pytest.raises(ValueError):
            run_checks(tables, [wrong])
