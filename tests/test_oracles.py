"""Every job that has SQL stating its result returns the same rows as that SQL in DuckDB.

Run over the smallest tables and over the odd copy (nulls, repeated rows and
repeated keys).
"""

import pytest

from inspectra.plans import jobs
from inspectra.plans.oracle import ORACLE_SQL
from tests.compare import diff, duck_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_its_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    rows = df.collect()
    cols, expected = duck_rows(data_dir, ORACLE_SQL[name])
    assert df.columns == cols
    missing, extra = diff(rows, expected)
    assert not missing and not extra, (missing[:3], extra[:3])
