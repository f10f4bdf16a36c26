import datetime
import math
import os
import tempfile

import duckdb
import pytest

from foldsafe.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="foldsafe-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="foldsafe-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


TABLES = [
    "usage_train", "usage_test", "health_train", "health_test", "exam_train", "store_daily", "oil_price", "holiday_events",
    "team_seasons", "tournaments", "match_results", "model_scores", "documents", "project_files", "package_files", "license_texts",
]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_null(v):
    """NULL or NaN: pandas turns NULL into NaN in float columns, so both read as missing here."""
    if v is None:
        return True
    if isinstance(v, float):
        return math.isnan(v)
    try:
        import pandas as pd

        return v is pd.NaT or v is pd.NA
    except ImportError:
        return False


def _plain(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        return v.date()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [None if _is_null(x) else x for x in v]
    return None if _is_null(v) else v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def _key(v):
    v = _plain(v)
    return tuple(v) if isinstance(v, list) else (str(v) if not isinstance(v, (int, float, type(None))) else v)


def assert_same_rows(spark_df, sql: str, root: str, key=None, tol: float = 1e-6):
    """Compare a Spark result with DuckDB SQL on the same tables, row by row on the given key."""
    ref = duck(root).execute(sql).fetch_df()
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    missing = [c for c in cols if c not in ref.columns]
    assert not missing, f"SQL lacks columns {missing}"
    ref = ref[cols]
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"
    key = list(key or cols)

    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            out.setdefault(tuple(_key(rec[c]) for c in key), []).append(rec)
        return out

    g, r = keyed(got), keyed(ref)
    assert set(g) == set(r), f"keys differ: {sorted(set(g) ^ set(r), key=str)[:5]}"
    for k in g:
        assert len(g[k]) == len(r[k]), k
        for a, b in zip(g[k], r[k]):
            for c in cols:
                va, vb = _plain(a[c]), _plain(b[c])
                assert _close(va, vb, tol), f"{k} {c}: spark={va!r} sql={vb!r}"
