import json

from pyspark.sql import functions as F

from hopframe.operators import submit
from hopframe.sources import probe_files


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, mid, agents, f, None) for i, mid, agents, f in rows],
        "request_id bigint, measurement_id string, agents string, probe_file string, "
        "submitted_at timestamp")


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def _probe_lines(n):
    return [f"10.0.{i // 250}.{i % 250 + 1},24000,33434,{i % 30 + 1},ICMP" for i in range(n)]


def test_packing_limits(spark):
    frames = spark.createDataFrame([(1, i, bytes([i]) * 48) for i in range(5)],
                                   "request_id bigint, seq bigint, frame binary")
    by96 = submit.pack_probes(frames, 96, "request_id").orderBy("message_index").collect()
    assert [m.n_records for m in by96] == [2, 2, 1]
    assert b"".join(m.value for m in by96) == b"".join(bytes([i]) * 48 for i in range(5))
    assert [m.n_records for m in submit.pack_probes(frames, 95, "request_id").collect()] == [1] * 5


def test_no_probes_no_messages(spark):
    frames = spark.createDataFrame([], "request_id bigint, seq bigint, frame binary")
    assert submit.pack_probes(frames, 100, "request_id").count() == 0


def test_submit_full_messages_headers_and_end_flag(spark):
    requests = _requests(spark, [
        (1, "m-1", "a1:10.0.0.1, a2:[2001:db8::1]", "big"),
        (2, None, "a3:10.0.0.3", "small"),
        (3, "m-3", "a1:bad", "small"),
        (4, "m-4", "a1:10.0.0.1", "broken"),
    ])
    lines = _lines(spark, {"big": _probe_lines(20_626), "small": _probe_lines(3),
                           "broken": ["10.0.0.1,1,2,3,TCP"]})
    messages, rejected = submit.submit_probes(requests, lines)
    out = messages.orderBy("request_id", "message_index").collect()
    assert [(m.request_id, m.message_index, m.n_records, m.end_of_measurement) for m in out] == [
        (1, 0, 20_625, False), (1, 1, 1, True), (2, 0, 3, True)]
    assert len(out[0].value) == 990_000
    h = [(x.key, x.value.decode()) for x in out[1].headers]
    assert h == [("a1", json.dumps({"src_ip": "10.0.0.1"}, separators=(",", ":"))),
                 ("a2", '{"src_ip":"2001:db8::1"}'), ("measurement_id", "m-1"),
                 ("end_of_measurement", "true")]
    assert [x.key for x in out[2].headers] == ["a3", "end_of_measurement"]
    assert out[0].key == b"" and out[0].topic == "probes"
    rej = {r.request_id: (r.stage, r.reason, r.record_no) for r in rejected.collect()}
    assert rej == {3: ("targets", "invalid_address", None), 4: ("probe_file", "bad_protocol", 1)}
    summary = submit.submission_summary(messages).orderBy("request_id").collect()
    assert [(s.request_id, s.n_messages, s.n_probes) for s in summary] == [(1, 2, 20_626),
                                                                           (2, 1, 3)]


def test_embedded_tracking_headers(spark):
    requests = _requests(spark, [(1, "m-1", "a1:10.0.0.1", "f")])
    messages, _ = submit.submit_probes(requests, _lines(spark, {"f": _probe_lines(2)}),
                                       embed=True)
    header = messages.select(F.col("headers")[0]["value"].cast("string").alias("v")).first().v
    assert json.loads(header) == {"src_ip": "10.0.0.1", "measurement_id": "m-1",
                                  "end_of_measurement": True}


def test_a_file_is_packed_once_for_all_its_requests(spark):
    requests = _requests(spark, [(i, None, "a1:10.0.0.1", "f" if i else "unused")
                                 for i in range(6)])
    lines = _lines(spark, {"f": _probe_lines(5), "unsent": _probe_lines(3)})
    frames = submit.requested_frames(requests, submit.encode_probes(
        probe_files.read_probe_files(lines)))
    assert {r.file for r in frames.select("file").collect()} == {"f"}
    packed = submit.pack_probes(frames, 96)
    assert packed.count() == 3
    sent = submit.for_each_request(packed, requests).collect()
    assert sorted((r.request_id, r.message_index) for r in sent) == [
        (i, k) for i in range(1, 6) for k in range(3)]
    assert len({bytes(r.value) for r in sent}) == 3
