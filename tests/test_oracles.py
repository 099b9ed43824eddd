"""Each report against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from shelfwise.model import RAW_SCHEMAS
from shelfwise.oracles import ORACLE_SQL
from shelfwise.retail import REPORTS, Retail
from tests.conftest import as_multiset

FOLDERS = ("sf0.01", "odd")


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = REPORTS[name](Retail.load(spark, path)).collect()
    want = _duck(path).execute(ORACLE_SQL[name]).fetchall()
    g, w = as_multiset(got), as_multiset(want)
    assert len(got) == len(want), f"{name}: {len(got)} rows, oracle {len(want)}"
    missing, extra = w - g, g - w
    assert not missing and not extra, f"{name}: missing {list(missing)[:3]} extra {list(extra)[:3]}"
