import os

import pytest
from pyspark.sql import SparkSession

from journey_credit.session import apply_recommended_conf

RAW_DDL = (
    "customer_id string, journey_id string, touchpoint_id string, touchpoint_order string, timestamp string, "
    "channel string, campaign string, device string, converted bigint, is_conversion bigint, "
    "conversion_value double, loaded_at timestamp_ntz"
)

# The hand-worked example: four journeys, three converted.
EXAMPLE = """C1,JA,JA-1,1,2025-01-01 00:00:00,Paid Search,Brand Search,Mobile,1,0,0
C1,JA,JA-2,2,2025-01-08 00:00:00,Email,Newsletter,Mobile,1,0,0
C1,JA,JA-3,3,2025-01-15 00:00:00,Paid Search,Product Search,Desktop,1,0,0
C1,JA,JA-4,4,2025-01-22 00:00:00,Direct,Direct Visit,Desktop,1,1,150
C2,JB,JB-1,1,2025-01-28 12:00:00,Display,Retargeting,Tablet,1,0,0
C2,JB,JB-2,2,2025-02-04 12:00:00,Email,Newsletter,Mobile,1,1,90
C1,JC,JC-1,1,2025-02-10 08:00:00,Direct,Direct Visit,Mobile,1,1,60
C3,JD,JD-1,1,2025-02-11 09:00:00,Referral,Affiliate,Desktop,0,0,0
C3,JD,JD-2,2,2025-02-11 10:30:00,Display,Prospecting,Desktop,0,0,0"""


def example_rows():
    import datetime as dt

    rows = []
    for k, line in enumerate(EXAMPLE.splitlines()):
        p = line.split(",")
        loaded = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=k)
        rows.append([*p[:8], int(p[8]), int(p[9]), float(p[10]), loaded])
    return rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[4]")
        .appName("journey-credit-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    apply_recommended_conf(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def make_raw(spark):
    def build(rows):
        return spark.createDataFrame(rows, RAW_DDL)

    return build


@pytest.fixture()
def example(make_raw):
    return make_raw(example_rows())
