"""Shared fixtures: one local Spark session and DuckDB views over the feed tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from regionflow.session import build_session

FEED_TABLES = (
    "case_reports", "us_reports", "confirmed_wide", "report_lines", "vaccinations",
    "doses_by_vaccine", "doses_by_age", "state_vaccine_feed", "vaccine_locations",
    "dose_records", "merged_feed", "place_codes", "country_flags",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="regionflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="regionflow-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with one view per feed table of ``folder``."""
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def scale_dir(request):
    """The sf0.01 tables and the small copy with nulls, repeated rows and repeated keys."""
    return data_dir(request.param)


@pytest.fixture(scope="session")
def scale_duck(scale_dir):
    con = duck_views(scale_dir)
    yield con
    con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(records):
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Compare a Spark result with a DuckDB result as multisets of rows."""
    cols = columns or spark_df.columns
    got = _rows([tuple(r[c] for c in cols) for r in spark_df.collect()])
    index = [duck_rel.columns.index(c) for c in cols]
    want = _rows([tuple(r[i] for i in index) for r in duck_rel.fetchall()])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
