"""Every query with reference SQL returns the same rows as that SQL (order ignored).

Runs over the smallest tables and over the odd tables, which hold nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.comparison import differences, duckdb_over
from watchlens import runs
from watchlens.reference_sql import reference_sql, reference_sql_names

BATCH_QUERIES = [name for name in reference_sql_names() if hasattr(runs, f"{name}_run")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duckdb_over(root)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_reference_sql(spark, tables, name):
    root, con = tables
    result = getattr(runs, f"{name}_run")(spark, root)
    assert differences(result, con, reference_sql(name)) == ""
