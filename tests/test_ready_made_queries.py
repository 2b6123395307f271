"""Integration tests for built-in queries that cannot be expressed in SQL. Their operators have separate exact tests."""

import pytest

from tests.support import assert_same_rows, collect_rows, get_tables_dir
from threshfold.models import cox
from threshfold.plans import retention


def test_cox_fit_is_independent_of_moment_aggregation_strategy(spark, monkeypatch):
    expected = collect_rows(retention.cox_hazard_fit(spark, get_tables_dir("sf0.001")))
    monkeypatch.setattr(cox, "MAX_PARTIAL_NUMBERS", 0)
    assert_same_rows(
        collect_rows(retention.cox_hazard_fit(spark, get_tables_dir("sf0.001"))),
        expected,
    )
