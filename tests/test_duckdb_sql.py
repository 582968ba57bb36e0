"""Every job that has DuckDB SQL returns the same rows (and columns) as DuckDB does."""

from __future__ import annotations

import pytest

from table_checks import duck, rows_of_duck, rows_of_spark, same_rows, sf_dir
from facility_analytics.plans import jobs
from facility_analytics.plans.duckdb_sql import ORACLES

NAMES = sorted(n for n in ORACLES if hasattr(jobs, f"{n}_job"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, name, folder):
    d = sf_dir(folder)
    df = getattr(jobs, f"{name}_job")(spark, d)
    con = duck(d)
    rel = con.sql(ORACLES[name])
    assert df.columns == rel.columns
    got, want = rows_of_spark(df), rows_of_duck(con, ORACLES[name])
    assert len(got) == len(want)
    assert same_rows(got, want)
