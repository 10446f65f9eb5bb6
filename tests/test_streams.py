"""Topic streams against plain-Python readings of the captured records, with
restarts on the same checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow.streaming import counter, rides
from cabflow.streaming.broker import TopicSource, record_sink_writer
from cabflow.sources.tables import read_landed_lines, read_table
from tests import plain_avro as AR
from tests import plain_csv as LR
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
ARROW_RECORD = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
    ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
ARROW_RECORD_DDL = ("key binary, value binary, topic string, partition int, offset bigint, "
                    "timestamp timestamp, timestampType int")
VALUE_NAMES = ["vendorId", "passenger_count", "trip_distance", "payment_type", "total_amount"]


def write_capture(folder, name, records):
    """records: dicts with the broker record columns."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(records, schema=ARROW_RECORD)
    pq.write_table(table, os.path.join(folder, name))


def capture_rows(spark, folder, table):
    return [r.asDict() for r in read_table(spark, folder, table).collect()]


def utc(r):
    ts = r["timestamp"]
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


# ---------------------------------------------------------------------------
# Counter topic


def counter_number(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    n = obj.get("number")
    if isinstance(n, bool) or not isinstance(n, int) or not -2**63 <= n < 2**63:
        return None
    return n


def distinct_records(records):
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def expected_counters(records):
    out = []
    for r in distinct_records(records):
        n = counter_number(r["value"])
        out.append((r["topic"], r["partition"], r["offset"], utc(r), n, n is not None))
    return out


def made_up_counter_records(start, first_offset, values):
    """Counter messages one second apart (made up for the test)."""
    return [{"key": None, "value": v, "topic": "counter_demo", "partition": 0,
             "offset": first_offset + i, "timestamp": start + dt.timedelta(seconds=i),
             "timestampType": 0} for i, v in enumerate(values)]


def rows_utc(rows):
    return [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) and v.tzinfo else
                  (v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v) for v in r)
            for r in rows]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_counter_consume_matches_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = counter.counter_stream_consume_from_tables(spark, folder).collect()
    expected = expected_counters(capture_rows(spark, folder, "counter_messages"))
    assert_same_rows(rows_utc(got), expected, "counter consume")


def test_counter_consume_resumes_without_loss_or_repeats(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
    # Message bodies made up for the test: valid, malformed and off-schema JSON.
    first = made_up_counter_records(start, 0, [
        b'{"number": 0}', b'{"number": 1}', b'{"number": "2"}', b'{"numb', b"",
        b'{"number": 1.5}', b' {"number": 6, "extra": true} ', b"\xff\xfe"])
    second = made_up_counter_records(start + dt.timedelta(seconds=8), 8, [
        b'{"number": 8}', b"null", b'{"number": 99999999999999999999}', b'{"Number": 3}'])
    redelivered = [dict(first[1]), dict(first[6])]
    topic = str(tmp_path / "topic")
    work = str(tmp_path / "work")
    source = TopicSource(path=topic)
    write_capture(topic, "part-0.parquet", first)
    counter.consume_counters(spark, source, f"{work}/out", f"{work}/rejects", f"{work}/ckpt")
    write_capture(topic, "part-1.parquet", second + redelivered)
    got = counter.consume_counters(spark, source, f"{work}/out", f"{work}/rejects",
                                   f"{work}/ckpt").collect()
    expected = expected_counters(first + second)
    assert_same_rows(rows_utc(got), expected, "counter restart")
    assert len(got) == 12
    rejects = spark.read.parquet(f"{work}/rejects").collect()
    assert sorted(r.offset for r in rejects) == sorted(
        e[2] for e in expected if not e[5])
    raw = {r.offset: r.raw_text for r in rejects}
    assert raw[2] == '{"number": "2"}' and raw[4] == ""


def sessions_by_brute_force(records, gap=dt.timedelta(minutes=10)):
    recs = sorted(distinct_records(records), key=utc)
    groups, current = [], []
    for r in recs:
        if current and utc(r) - utc(current[-1]) > gap:
            groups.append(current)
            current = []
        current.append(r)
    if current:
        groups.append(current)
    out = []
    for g in groups:
        nums = [counter_number(r["value"]) for r in g]
        valid = [n for n in nums if n is not None]
        out.append((utc(g[0]), utc(g[-1]), len(g), len(valid),
                    len(set(valid)) if valid else None,
                    min(valid) if valid else None, max(valid) if valid else None))
    return out


def test_counter_sessions_split_on_gaps_longer_than_the_gap(spark, tmp_path):
    t0 = dt.datetime(2024, 2, 1, 8, 0, tzinfo=UTC)
    a = made_up_counter_records(t0, 0, [b'{"number": %d}' % i for i in range(5)])
    # Exactly ten minutes after the last record: still the same run.
    b = made_up_counter_records(a[-1]["timestamp"] + dt.timedelta(minutes=10), 5,
                                [b'{"number": 7}', b"oops"])
    # Ten minutes and a microsecond later: a new run, all of it invalid.
    c = made_up_counter_records(b[-1]["timestamp"] + dt.timedelta(minutes=10, microseconds=1),
                                7, [b"oops", b"[]"])
    # A run two days later, with a redelivered copy.
    d = made_up_counter_records(t0 + dt.timedelta(days=2), 9, [b'{"number": 0}'] * 3)
    records = a + b + c + d + [dict(d[0])]
    topic = str(tmp_path / "topic")
    write_capture(topic, "part-0.parquet", records)
    got = counter.counter_sessions(spark, TopicSource(path=topic), str(tmp_path / "s"),
                                   str(tmp_path / "ckpt")).collect()
    expected = sessions_by_brute_force(records)
    assert len(expected) == 3
    assert_same_rows(rows_utc(got), expected, "sessions")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_counter_sessions_match_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = counter.counter_stream_sessions_from_tables(spark, folder).collect()
    expected = sessions_by_brute_force(capture_rows(spark, folder, "counter_messages"))
    assert_same_rows(rows_utc(got), expected, "sessions")


# ---------------------------------------------------------------------------
# Ride topic


def registry_of(spark, folder):
    return rides.Registry.from_table(read_table(spark, folder, "avro_schemas"))


def expected_rides(records, registry):
    out = []
    for r in distinct_records(records):
        k_outcome, k = AR.decode(r["key"], registry.keys, ["vendorId"])
        outcome, v = AR.decode(r["value"], registry.values, VALUE_NAMES)
        ok = outcome == "ok"
        out.append((r["topic"], r["partition"], r["offset"], utc(r),
                    k["vendorId"] if k_outcome == "ok" else None,
                    *[v[n] if ok else None for n in VALUE_NAMES],
                    None if ok else outcome))
    return out


def split_capture(records):
    """The capture as two deliveries: each partition's lower half of offsets first."""
    by_part = defaultdict(list)
    for r in records:
        by_part[r["partition"]].append(r["offset"])
    cut = {p: sorted(o)[len(o) // 2] for p, o in by_part.items()}
    first = [r for r in records if r["offset"] < cut[r["partition"]]]
    second = [r for r in records if r["offset"] >= cut[r["partition"]]]
    return first, second


@pytest.fixture(scope="module")
def ride_run(spark, data_root, tmp_path_factory):
    """Consume, total and count the sf0.01 ride capture in two deliveries with a
    restart between them, on one checkpoint per consumer."""
    folder = os.path.join(data_root, "sf0.01")
    records = capture_rows(spark, folder, "ride_messages")
    registry = registry_of(spark, folder)
    base = tmp_path_factory.mktemp("rides")
    topic = str(base / "topic")
    source = TopicSource(path=topic)
    first, second = split_capture(records)
    out = {}
    for i, part in enumerate((first, second)):
        write_capture(topic, f"part-{i}.parquet", part)
        out["consumed"] = rides.consume_rides(spark, source, registry, f"{base}/decoded",
                                              f"{base}/rejects", f"{base}/c1")
        out["totals"] = rides.vendor_totals_stream(spark, f"{base}/decoded", f"{base}/totals",
                                                   f"{base}/c2")
        out["minutes"] = rides.minute_counts_stream(spark, f"{base}/decoded",
                                                    f"{base}/minutes", f"{base}/c3")
    out["expected"] = expected_rides(records, registry)
    out["rejects"] = spark.read.parquet(f"{base}/rejects")
    return out


def test_ride_consume_matches_plain_python_across_a_restart(ride_run):
    assert_same_rows(rows_utc(ride_run["consumed"].collect()), ride_run["expected"], "rides")


def test_ride_rejects_keep_raw_bytes_and_reason(ride_run):
    failed = {(e[0], e[1], e[2]): e[-1] for e in ride_run["expected"] if e[-1] is not None}
    got = {(r.topic, r.partition, r.offset): r.reason for r in ride_run["rejects"].collect()}
    assert got == failed
    assert ride_run["rejects"].where("value IS NULL AND reason <> 'null_value'").count() == 0


def f64(x):
    return struct.unpack("<f", struct.pack("<f", x))[0]


def test_vendor_totals_equal_sums_of_decoded_rides(ride_run):
    sums = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for e in ride_run["expected"]:
        if e[-1] is None:
            s = sums[e[5]]
            s[0] += 1
            s[1] += e[6]
            s[2] += f64(e[7])
            s[3] += f64(e[9])
    expected = [(v, *s) for v, s in sums.items()]
    assert_same_rows(ride_run["totals"].collect(), expected, "vendor totals")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rides_in_the_lake_are_those_that_decode(spark, data_root, tmp_path, folder_name):
    folder = os.path.join(data_root, folder_name)
    records, registry = capture_rows(spark, folder, "ride_messages"), registry_of(spark, folder)
    topic, table = str(tmp_path / "topic"), str(tmp_path / "rides")
    # Two deliveries, the second of which repeats a tenth of the first.
    half = len(records) // 2
    for i, part in enumerate((records[:half], records[half:] + records[:half // 10])):
        write_capture(topic, f"part-{i}.parquet", part)
        rides.land_rides(spark, TopicSource(path=topic), registry, table, str(tmp_path / "rejects"),
                         str(tmp_path / "checkpoint"))
    decoded = expected_rides(records, registry)
    expected = [(e[3].strftime("%Y-%m"), *e[:-1]) for e in decoded if e[-1] is None]
    assert_same_rows(rows_utc(rides.lake_rides(spark, table).collect()), expected, "rides in the lake")
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == len(decoded) - len(expected)


def test_copies_are_dropped_before_rides_are_decoded(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    records, decode, decoded = capture_rows(spark, folder, "ride_messages"), rides.decode_rides, []

    def counted(batch, registry):
        decoded.append(None if batch.isStreaming else batch.count())
        return decode(batch, registry)

    monkeypatch.setattr(rides, "decode_rides", counted)
    write_capture(str(tmp_path / "topic"), "part-0.parquet", records + records[:50])
    rides.land_rides(spark, TopicSource(path=str(tmp_path / "topic")), registry_of(spark, folder),
                     str(tmp_path / "rides"), str(tmp_path / "rejects"), str(tmp_path / "checkpoint"))
    assert decoded == [len(distinct_records(records))]


def test_minute_counts_cover_every_record(ride_run):
    counts = defaultdict(lambda: [0, 0.0])
    for e in ride_run["expected"]:
        if e[-1] is None:
            ts = e[3].replace(second=0, microsecond=0)
            counts[(ts, e[5])][0] += 1
            counts[(ts, e[5])][1] += e[7]
    expected = [(k[0], k[1], c[0], c[1]) for k, c in counts.items()]
    got = ride_run["minutes"].collect()
    assert_same_rows(rows_utc(got), expected, "minute counts")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reject_summary_counts_outcomes_and_copies(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    records = capture_rows(spark, folder, "ride_messages")
    registry = registry_of(spark, folder)
    copies = Counter((r["topic"], r["partition"], r["offset"]) for r in records)
    summary = defaultdict(lambda: [0, 0])
    for r in distinct_records(records):
        outcome, _ = AR.decode(r["value"], registry.values, VALUE_NAMES)
        s = summary[(r["partition"], outcome)]
        s[0] += 1
        s[1] += copies[(r["topic"], r["partition"], r["offset"])] - 1
    expected = [(p, o, *s) for (p, o), s in summary.items()]
    got = rides.ride_reject_summary_from_tables(spark, folder).collect()
    assert_same_rows(got, expected, "reject summary")


def whole_int(v):
    if v is None or v != v or v != int(v) or not -2**31 <= v < 2**31:
        return None
    return int(v)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_produced_records_decode_to_the_landed_fields(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = [(r.file_name, r.line_no, r.line)
             for r in read_landed_lines(spark, folder).collect()]
    registry = registry_of(spark, folder)
    expected = {}
    for f, n, line, indexed in LR.data_lines(lines):
        t = LR.typed(LR.fields_after_index(line, indexed))
        fields = [whole_int(t[0]), whole_int(t[3]),
                  None if t[4] is None else f64(t[4]),
                  whole_int(t[9]), None if t[16] is None else f64(t[16])]
        if all(x is not None for x in fields):
            expected[(f, n)] = fields
    got = rides.ride_stream_produce_from_tables(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        k_outcome, k = AR.decode(r.key, registry.keys, ["vendorId"])
        outcome, v = AR.decode(r.value, registry.values, VALUE_NAMES)
        assert k_outcome == outcome == "ok"
        assert struct.unpack(">I", r.key[1:5])[0] == 1
        assert struct.unpack(">I", r.value[1:5])[0] == 2
        assert [v[n] for n in VALUE_NAMES] == expected[(r.file_name, r.line_no)]
        assert k["vendorId"] == v["vendorId"]


# ---------------------------------------------------------------------------
# Producing counter messages


def test_counter_sequence_publishes_json_numbers(spark, tmp_path):
    sink = str(tmp_path / "topic")
    counter.publish_counters(counter.counter_sequence(spark, 25), sink)
    got = spark.read.parquet(sink)
    assert got.where("key IS NOT NULL OR topic <> 'counter_demo'").count() == 0
    values = sorted(counter_number(bytes(r.value)) for r in got.collect())
    assert values == list(range(25))


def test_throttled_counter_stream_stops_at_the_total(spark, tmp_path):
    import time
    sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    query = counter.publish_counters(counter.counter_sequence(spark, 12, rows_per_second=20),
                                     sink, checkpoint=ckpt)
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            if os.path.isdir(sink):
                written = spark.read.schema("key binary, value binary, topic string").parquet(sink)
                if written.count() >= 12:
                    break
            time.sleep(0.5)
        time.sleep(1.5)
    finally:
        query.stop()
    values = sorted(counter_number(bytes(r.value)) for r in spark.read.parquet(sink).collect())
    assert values == list(range(12))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_republished_counters_round_trip_the_valid_numbers(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = counter.counter_stream_republish_from_tables(spark, folder).collect()
    expected = {(e[1], e[2]): e[4] for e in expected_counters(
        capture_rows(spark, folder, "counter_messages")) if e[5]}
    assert len(got) == len(expected)
    assert {(r.partition, r.offset): counter_number(bytes(r.value)) for r in got} == expected


def test_throttled_consume_spreads_over_batches_and_keeps_each_record_once(spark, tmp_path):
    start = dt.datetime(2024, 4, 2, 9, 0, tzinfo=UTC)
    # Three deliveries made up for the test; the later ones repeat earlier records.
    parts = [made_up_counter_records(start, 0, [b'{"number": %d}' % i for i in range(4)]),
             made_up_counter_records(start + dt.timedelta(seconds=4), 4, [b'{"number": 4}',
                                                                           b"bad"]),
             made_up_counter_records(start + dt.timedelta(seconds=6), 6, [b'{"number": 6}'])]
    parts[1] = parts[1] + [dict(parts[0][0])]
    parts[2] = parts[2] + [dict(parts[0][3]), dict(parts[1][0])]
    topic = str(tmp_path / "topic")
    for i, part in enumerate(parts):
        write_capture(topic, f"part-{i}.parquet", part)
    work = str(tmp_path / "work")
    got = counter.consume_counters(spark, TopicSource(path=topic, max_per_trigger=1),
                                   f"{work}/out", f"{work}/rejects", f"{work}/ckpt").collect()
    names = ["batch_id=0", "batch_id=1", "batch_id=2"]
    assert sorted(n for n in os.listdir(f"{work}/out") if n.startswith("batch_id")) == names
    blocks = os.listdir(f"{work}/out/_seen/topic_partition=0")
    assert blocks == ["offset_block=0"]
    assert sorted(os.listdir(f"{work}/out/_seen/topic_partition=0/offset_block=0")) == names
    assert_same_rows(rows_utc(got), expected_counters(parts[0] + parts[1] + parts[2]),
                     "throttled consume")


def test_sessions_close_across_batches(spark, tmp_path):
    t0 = dt.datetime(2024, 5, 1, 6, 0, tzinfo=UTC)
    # Runs made up for the test, each delivered in its own file, hours apart.
    runs = [made_up_counter_records(t0 + dt.timedelta(hours=3 * k), 10 * k,
                                    [b'{"number": %d}' % i for i in range(3)])
            for k in range(3)]
    topic = str(tmp_path / "topic")
    for i, run in enumerate(runs):
        write_capture(topic, f"part-{i}.parquet", run)
    got = counter.counter_sessions(spark, TopicSource(path=topic, max_per_trigger=1),
                                   str(tmp_path / "s"), str(tmp_path / "ckpt")).collect()
    expected = sessions_by_brute_force(runs[0] + runs[1] + runs[2])
    assert len(expected) == 3
    assert_same_rows(rows_utc(got), expected, "sessions across batches")


def test_sessions_keep_runs_that_arrive_hours_late(spark, tmp_path):
    t0 = dt.datetime(2024, 5, 1, 6, 50, tzinfo=UTC)
    # Runs made up for the test: the one of 08:50 comes last, after a restart. The first
    # spans a full hour's end.
    runs = [made_up_counter_records(t0 + dt.timedelta(hours=h), 10 * k,
                                    [b'{"number": %d}' % i for i in range(3)])
            for k, h in enumerate((0, 5, 11, 2))]
    runs[0][2]["timestamp"] += dt.timedelta(minutes=9, seconds=59)
    topic, places = str(tmp_path / "topic"), (str(tmp_path / "s"), str(tmp_path / "ckpt"))
    for i, run in enumerate(runs[:3]):
        write_capture(topic, f"part-{i}.parquet", run)
    assert counter.counter_sessions(spark, TopicSource(path=topic), *places).count() == 3
    write_capture(topic, "part-3.parquet", runs[3])
    got = counter.counter_sessions(spark, TopicSource(path=topic), *places).collect()
    assert (len(got), sum(r.messages for r in got)) == (4, 12)
    assert_same_rows(rows_utc(got), sessions_by_brute_force(sum(runs, [])), "late sessions")


def test_late_records_extend_and_join_delivered_sessions(spark, tmp_path):
    t0 = dt.datetime(2024, 5, 1, 6, 40, tzinfo=UTC)
    topic, places = str(tmp_path / "topic"), (str(tmp_path / "s"), str(tmp_path / "ckpt"))
    # Runs made up for the test: minutes after t0, in three deliveries. The second fills the gap
    # between two sessions and opens one before them, the third only adds to the last session.
    deliveries = [(0, 5, 22, 30, 200), (13, 14, -60), (201,)]
    records = []
    for i, minutes in enumerate(deliveries):
        own = [made_up_counter_records(t0 + dt.timedelta(minutes=m), len(records) + k, [b'{"number": %d}' % m])[0]
               for k, m in enumerate(minutes)]
        records += own
        write_capture(topic, f"part-{i}.parquet", own)
        got = counter.counter_sessions(spark, TopicSource(path=topic), *places).collect()
        assert_same_rows(rows_utc(got), sessions_by_brute_force(records), f"sessions after delivery {i}")
    assert [r.messages for r in sorted(got)] == [1, 6, 2]


def test_a_batch_that_broke_off_is_never_seen_and_repeated_once(spark, tmp_path, monkeypatch):
    from cabflow.streaming import broker
    # Records made up for the test.
    records = made_up_counter_records(dt.datetime(2024, 6, 1, tzinfo=UTC), 0, [b'{"number": 1}'] * 4)
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    write_capture(topic, "part-0.parquet", records)
    places = (TopicSource(path=topic), out, str(tmp_path / "rejects"), str(tmp_path / "ckpt"))

    def broken(*args):
        raise RuntimeError("stopped")

    def received():
        seen = spark.readStream.schema("offset bigint, batch_id bigint").parquet(out).select("offset")
        broker.run_to_end(seen.writeStream.foreachBatch(broker.batch_writer(str(tmp_path / "seen"))),
                          str(tmp_path / "reader"))
        return sorted(r.offset for r in broker.read_batches(spark, str(tmp_path / "seen"), "offset bigint").collect())

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(broker, "publish_folder", broken)
        counter.consume_counters(spark, *places)
    assert received() == []
    assert counter.consume_counters(spark, *places).count() == 4
    assert received() == [0, 1, 2, 3]


def test_files_of_a_batch_do_not_grow_with_its_tasks(spark, tmp_path):
    records = spark.range(2000, numPartitions=40).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        (F.col("id") % 5).alias("hour"))
    record_sink_writer(str(tmp_path), block_offsets=500, partition_by=("hour",))(records, 0)
    files = Counter(file.parent for file in tmp_path.rglob("part-*.parquet"))
    assert len(files) == 5 + 4 and set(files.values()) == {1}
    assert spark.read.parquet(str(tmp_path / "batch_id=0")).count() == 2000


def test_once_sink_reads_only_the_offset_blocks_a_batch_touches(spark, tmp_path):
    from cabflow.streaming import broker
    start = dt.datetime(2024, 6, 1, 0, 0, tzinfo=UTC)
    records = made_up_counter_records(start, 0, [b'{"number": %d}' % i for i in range(10)])
    sink = str(tmp_path / "sink")
    write = broker.record_sink_writer(sink, block_offsets=4)
    first = spark.createDataFrame(records[:6], ARROW_RECORD_DDL)
    write(broker.new_records(first, 0, sink, block_offsets=4), 0)
    # Batch 1 repeats offset 5 (block 1) and adds offsets 6..9 (blocks 1 and 2).
    second = spark.createDataFrame(records[5:], ARROW_RECORD_DDL)
    spans = second.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    paths = broker._block_paths(spark, sink, spans, 4)
    assert [p.rsplit("/", 2)[-2:] for p in paths] == [["topic_partition=0", "offset_block=1"]]
    fresh = broker.new_records(second, 1, sink, block_offsets=4)
    assert sorted(r.offset for r in fresh.collect()) == [6, 7, 8, 9]
    write(fresh, 1)
    # Replaying a batch marked done writes nothing new.
    write(broker.new_records(second, 1, sink, block_offsets=4), 1)
    stored = sorted(r.offset for r in broker.read_batches(spark, sink).collect())
    assert stored == list(range(10))


def test_minute_counts_with_a_delay_finalize_windows(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 3, 10, 0, 30)
    # Decoded rides made up for the test: two vendors, one failed record.
    rows = [("taxi_rides", 1, i, t0 + dt.timedelta(seconds=20 * i), 2, 2, 1, 1.5, 1, 9.5, None)
            for i in range(6)]
    rows += [("taxi_rides", 0, 0, t0, 1, 1, 2, 3.0, 2, 12.0, None),
             ("taxi_rides", 0, 1, t0, None, None, None, None, None, None, "truncated")]
    decoded = str(tmp_path / "decoded")
    spark.createDataFrame(rows, rides.RIDE_TABLE_SCHEMA).write.parquet(f"{decoded}/batch_id=0")
    got = rides.minute_counts_stream(spark, decoded, str(tmp_path / "counts"),
                                     str(tmp_path / "ckpt"), delay="1 hour").collect()
    counts = Counter()
    distance = Counter()
    for r in rows:
        if r[-1] is None:
            key = (r[3].replace(second=0), r[5])
            counts[key] += 1
            distance[key] += f64(r[7])
    expected = [(k[0], k[1], counts[k], distance[k]) for k in counts]
    assert_same_rows([(r.window_start.replace(tzinfo=None), r.vendorId, r.rides, r.distance)
                      for r in got], expected)


def test_long_running_consumer_picks_up_new_deliveries_once(spark, tmp_path):
    import time
    start = dt.datetime(2024, 2, 20, 7, 0, tzinfo=UTC)
    # Deliveries made up for the test; the second repeats a record of the first.
    first = made_up_counter_records(start, 0, [b'{"number": %d}' % i for i in range(3)])
    second = made_up_counter_records(start + dt.timedelta(seconds=3), 3,
                                     [b'{"number": 3}', b"oops"]) + [dict(first[2])]
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    write_capture(topic, "part-0.parquet", first)
    query = counter.start_counter_consumer(spark, TopicSource(path=topic), f"{work}/out",
                                           f"{work}/rejects", f"{work}/ckpt", "1 second")
    try:
        deadline = time.time() + 90
        wrote_second = False
        while time.time() < deadline:
            done = os.path.isdir(f"{work}/out/batch_id=0")
            if done and not wrote_second:
                write_capture(topic, "part-1.parquet", second)
                wrote_second = True
            if wrote_second:
                got = spark.read.parquet(f"{work}/out").collect()
                if len({r.offset for r in got}) == 5:
                    break
            time.sleep(1)
    finally:
        query.stop()
    got = spark.read.parquet(f"{work}/out").select(*counter.COUNTER_OUTPUT).collect()
    assert_same_rows(rows_utc(got), expected_counters(first + second), "long-running consumer")


def test_long_running_totals_follow_the_decoded_table(spark, tmp_path):
    import time
    from cabflow.streaming.broker import latest_per_key, read_batches
    t0 = dt.datetime(2024, 3, 5, 8, 0, 0)
    # Decoded rides made up for the test, delivered in two files.
    first = [("taxi_rides", 1, i, t0, 2, 2, 1, 1.5, 1, 9.5, None) for i in range(3)]
    second = [("taxi_rides", 0, 0, t0, 1, 1, 3, 2.25, 2, 7.0, None),
              ("taxi_rides", 0, 1, t0, None, None, None, None, None, None, "bad_magic")]
    decoded = str(tmp_path / "decoded")
    spark.createDataFrame(first, rides.RIDE_TABLE_SCHEMA).write.parquet(f"{decoded}/batch_id=0")
    sink, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    query = rides.start_vendor_totals(spark, decoded, sink, ckpt, interval="1 second")
    try:
        deadline, added, got = time.time() + 90, False, {}
        while time.time() < deadline:
            committed = os.path.isdir(sink) and any(
                os.path.exists(os.path.join(sink, d, "_SUCCESS")) for d in os.listdir(sink))
            if committed:
                got = {r.vendorId: (r.rides, r.passengers, r.distance, r.revenue)
                       for r in latest_per_key(read_batches(spark, sink), ["vendorId"]).collect()}
            if got and not added:
                spark.createDataFrame(second, rides.RIDE_TABLE_SCHEMA).write.parquet(
                    f"{decoded}/batch_id=1")
                added = True
            if 1 in got:
                break
            time.sleep(1)
    finally:
        query.stop()
    assert got == {2: (3, 3, 4.5, 28.5), 1: (1, 3, 2.25, 7.0)}
