"""Queries compared with the DuckDB statements of what they return."""

from __future__ import annotations

import os

import pytest

from lading import entrypoints
from lading.oracle_sql import ORACLE_SQL
from tables import duckdb_rows, rows, same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_query_matches_sql(spark, data_dir, name, scale):
    sf_dir = os.path.join(data_dir, scale)
    cols, expected = duckdb_rows(sf_dir, ORACLE_SQL[name])
    got = rows(getattr(entrypoints, name)(spark, sf_dir), cols)
    ok, why = same_rows(got, expected)
    assert ok, f"{name}: {why}"
