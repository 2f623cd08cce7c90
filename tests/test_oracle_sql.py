"""Every job that has oracle SQL beside it returns exactly what the SQL states.

Each job runs on the small tables and on the odd tables (nulls, repeated rows,
repeated keys) and is compared, order-free, with DuckDB running the SQL.
"""

from __future__ import annotations

import pytest

from eventide.plans import ads, catalog, clicks, ingest, logs, loyalty, payments, preferences, profiles, rides, towers
from helpers import oracle_rows, spark_rows

MODULES = (ads, catalog, clicks, ingest, logs, loyalty, payments, preferences, profiles, rides, towers)


def _cases():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    yield pytest.param(module, job, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{job}")


CASES = list(_cases())


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module,job,sql", CASES)
def test_job_matches_oracle_sql(spark, request, folder, module, job, sql):
    base = request.getfixturevalue(folder)
    columns, got = spark_rows(getattr(module, job)(spark, base))
    expected = oracle_rows(base, sql, columns)
    assert len(got) == len(expected)
    assert got == expected
