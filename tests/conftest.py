import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from gamepulse.session import prepare_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("gamepulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    prepare_session(session)
    yield session


T0 = 1700000000  # 2023-11-14 22:13:20 UTC


def raw_frame(spark, payloads, start_offset=0):
    """Raw-topic rows for the given payload texts (or bytes), one partition, rising offsets."""
    rows = []
    for i, p in enumerate(payloads):
        data = p if isinstance(p, (bytes, bytearray)) else p.encode("utf-8")
        ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i)
        rows.append((0, start_offset + i, ts, bytearray(data)))
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, broker_ts timestamp, payload binary"
    )
