"""Every job with reference SQL matches it (DuckDB over the same Parquet)."""

from __future__ import annotations

import duckdb
import pytest

from compare import same_rows
from cropsignal.plans import jobs, reference_sql
from cropsignal.sources.tables import TABLE_NAMES

# Text columns that print a computed number: two engines sum in different
# orders, so a value within float noise of a rounding boundary may print
# one unit apart in the last place. They are compared as numbers.
PRINTED_NUMBERS = {"display_value"}


def _as_number(text):
    return float(text) if text not in (None, "") else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        path = data_dir.parent / request.param
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{path / name}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_reference_sql(spark, folder, name):
    path, duck = folder
    rel = duck.sql(reference_sql.BY_JOB[name])
    cols, expected = rel.columns, rel.fetchall()
    got = getattr(jobs, name)(spark, str(path))
    assert set(got.columns) == set(cols)
    actual = [tuple(r[c] for c in cols) for r in got.collect()]
    printed = [i for i, c in enumerate(cols) if c in PRINTED_NUMBERS]
    if printed:
        def numeric(rows):
            return [tuple(_as_number(v) if i in printed else v for i, v in enumerate(r))
                    for r in rows]
        expected, actual = numeric(expected), numeric(actual)
    ok, message = same_rows(expected, actual, loose={i: 0.0100001 for i in printed})
    assert ok, message
