"""Every standard job returns exactly what its reference SQL states.

Runs each job at two scales and on the small table copy that is full of NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from visit_analytics.plans import standard

CASES = sorted(standard.reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    df = getattr(standard, name)(spark, root)
    assert_same_rows(df, root, sql)
