"""Each query against an independent DuckDB statement of its result."""

import functools
import os

import pytest

from oracle import compare
from solum.plans import queries as q
from solum.plans.sql import oracle_queries

SQL = oracle_queries()


@pytest.fixture(scope="module", autouse=True)
def one_load_per_folder():
    """The given tables stay as they are here, so all queries may share one load of each folder."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(q, "load_plan", functools.cache(q.load_plan))
        yield


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    ok, message = compare(getattr(q, name)(spark, data_dir), data_dir, SQL[name], ignore=("logged_at",))
    assert ok, message
