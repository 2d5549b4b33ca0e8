"""Each query that has a DuckDB statement returns the statement's rows at sf0.01
and on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from lotwise import jobs
from lotwise.plans import sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_statement(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, name)(spark, root)
    assert_same(result, duck(sql.text(name), root))
