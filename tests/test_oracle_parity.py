"""Every query that SQL can state is compared with an independent DuckDB formulation."""

from __future__ import annotations

import pytest

from leadlens.oracle import ORACLE_SQL
from leadlens.plans import jobs

from .conftest import duck, duck_rows, folder, spark_rows

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def cons():
    return {f: duck(folder(f)) for f in FOLDERS}


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, cons, name, where):
    names, expected = duck_rows(cons[where], ORACLE_SQL[name])
    got = spark_rows(getattr(jobs, name)(spark, folder(where)), names)
    assert len(got) == len(expected)
    missing = [r for r in expected if r not in set(got)]
    extra = [r for r in got if r not in set(expected)]
    assert not missing and not extra, f"{name}: {missing[:3]} vs {extra[:3]}"
