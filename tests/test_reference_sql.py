"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from journey_credit.plans import jobs
from journey_credit.reference_queries import REFERENCE_SQL
from journey_credit.testing import rows_match

BATCH = [n for n in REFERENCE_SQL if not n.startswith("stream_")]


# sf0.01 is a scaled sample; "odd" is a small copy with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in ("touch_raw", "touch_relanded", "journey_archive", "channel_credit_export", "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(name, spark, folder):
    path, duck = folder
    want = duck.execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    ok, why = rows_match(got, want)
    assert ok, why
