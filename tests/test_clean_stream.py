"""The streaming cleaner publishes valid events and rejects the others with their reasons."""

from gamepulse.operators import rules as R
from gamepulse.operators import validation as V
from gamepulse.sources.raw_topic import stream_raw_topic
from gamepulse.streaming import cleaner
from tests.conftest import raw_frame
from tests.test_audits_validation import CONTRACT, CONTRACT_SCHEMA


def test_messages_are_judged_before_they_reach_the_writer(spark, tmp_path):
    # Made-up events for the test: valid, too long a user id, and no JSON.
    payloads = ['{"event-type":"init","time":1,"user-id":7}', '{"event-type":"init","time":1,"user-id":"abcdef"}', "{oops"]
    raw_frame(spark, payloads).write.parquet(str(tmp_path / "topic"))
    contracts = V.load_contracts(spark.createDataFrame(CONTRACT, CONTRACT_SCHEMA))
    seen = []

    class Watched(cleaner.CleanWriter):
        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            seen.append(batch.columns)

    clean, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    writer = Watched(R.rules_from_configs([]), clean, rejects, contracts)
    source = stream_raw_topic(spark, str(tmp_path / "topic"))
    cleaner.start(source, writer, str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()

    assert seen == [["kafka_partition", "kafka_offset", "broker_ts", "text", "reasons"]]
    assert [tuple(r) for r in cleaner.read_clean(spark, clean).collect()] == [
        (0, 0, '{"event-type":"init","time":1,"user-id":"7"}')
    ]
    rejected = spark.read.parquet(rejects).orderBy("kafka_offset").select("payload_text", "reasons").collect()
    assert [tuple(r) for r in rejected] == [(payloads[1], ["max_length:user-id"]), (payloads[2], ["unparseable"])]
