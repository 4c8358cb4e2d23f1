"""Every query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from launchlift import jobs
from launchlift.plans.sql import available, reference_sql
from tests.compare import diff_frames, duckdb_frame, spark_frame
from tests.conftest import data_dir, duck

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = data_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    return root, duck(root)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, scale, name):
    root, con = scale
    expected = duckdb_frame(con, reference_sql(name))
    actual = spark_frame(getattr(jobs, name)(spark, root))
    problem = diff_frames(actual, expected, rel=1e-9, abs_tol=1e-9)
    assert problem is None, problem
