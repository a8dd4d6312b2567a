"""Ranges of landed offsets, as a batch and over a feed that stops and goes on."""

import random
from datetime import datetime, timedelta, timezone

from lathe.operators import offsets
from lathe.streaming.offsets import offset_ranges_stream

SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def simple_ranges(rows):
    found = []
    for part, at, *_ in sorted((r[0], r[1]) for r in rows):
        if found and found[-1][0] == part and at <= found[-1][2] + 1:
            found[-1][3] += at == found[-1][2]
            found[-1][2] = at
        else:
            found.append([part, at, at, 0])
    return [tuple(r) for r in found]


def reported(ranges):
    rows = offsets.range_report(ranges, "kafka_partition").collect()
    return sorted((r.kafka_partition, r.first_offset, r.last_offset, r.n_copies) for r in rows)


def made_up_rows(seed, missing):
    """Invented records: two partitions in random order, with gaps and copies."""
    draw = random.Random(seed)
    rows = [(p, 95 + i, START + timedelta(seconds=i), None) for p in (0, 1) for i in range(60) if draw.random() > missing]
    rows += draw.choices(rows, k=15)
    draw.shuffle(rows)
    return rows


def test_ranges_cross_blocks(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 10)
    for seed, missing in ((1, 0), (2, 0.05), (3, 0.6)):
        rows = made_up_rows(seed, missing)
        got = offsets.offset_ranges(spark.createDataFrame(rows, SCHEMA), "kafka_partition", "kafka_offset", "kafka_ts")
        assert reported(got) == simple_ranges(rows)
    assert offsets.offset_ranges(spark.createDataFrame([], SCHEMA), "kafka_partition", "kafka_offset", "kafka_ts").count() == 0


def test_a_stopped_feed_goes_on_and_late_records_close_gaps(spark, tmp_path):
    rows, source = made_up_rows(4, 0), str(tmp_path / "in")
    for k in range(3):
        spark.createDataFrame(rows[k::3], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            stream = spark.readStream.schema(SCHEMA).parquet(source)
            query = offset_ranges_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True})
            query.awaitTermination(120)
            assert query.exception() is None
        landed = [r for j in range(k + 1) for r in rows[j::3]]
        assert reported(spark.read.parquet(str(tmp_path / "out" / f"batch={k}"))) == simple_ranges(landed)
    assert len(simple_ranges(rows)) == 2
