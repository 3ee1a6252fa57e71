import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from hopframe import schemas
from hopframe.functions import addresses, wire
from hopframe.operators import dispatch, replies, submit
from tests.helpers import mapped

PROBE_VECTOR = bytes.fromhex(
    "0000000005000000" "0000000001000100" "c05d9a8201000200" "0100000082000000"
    "0000000000000000" "0000ffff7f000001")

REPLY_VECTOR = bytes.fromhex(
    "0000000016000000" "0000000004000600" "15cdc0081710a617" "07003800fa01010b"
    "0005341223000100" "c05d9a827b000000" "150000003a000000" "1500000082000000"
    "1900000082000000" "1d0000000f000000" "2100000082000000" "2500000082000000"
    "6167656e74310000" "0000000000000000" "0000ffffc0000201" "0000000000000000"
    "0000ffff0a000001" "0400000001000000" "813e000000010100" "0000000000000000"
    "0000ffff0a000001" "0000000000000000" "0000ffffc6336407")

REPLY_ROW = dict(
    agent_id="agent1", interface="eth0", capture_error=None,
    time_received_ns=1704067200123456789, reply_src_addr=mapped("192.0.2.1"),
    reply_dst_addr=mapped("10.0.0.1"), reply_id=7, reply_size=56, reply_ttl=250,
    reply_quoted_ttl=1, reply_protocol=1, reply_icmp_type=11, reply_icmp_code=0,
    reply_mpls_labels=[(16001, 0, True, 1)], probe_src_addr=mapped("10.0.0.1"),
    probe_dst_addr=mapped("198.51.100.7"), probe_id=4660, probe_size=35, probe_ttl=5,
    probe_protocol=1, probe_src_port=24000, probe_dst_port=33434, rtt=123)


def test_probe_frame_vector(spark):
    df = spark.createDataFrame([("127.0.0.1", 24000, 33434, 1, "ICMP")],
                               "a string, src_port int, dst_port int, ttl int, protocol string")
    df = addresses.with_text_address(df, "a", "dst_addr")
    assert submit.encode_probes(df).first().frame == PROBE_VECTOR


def test_reply_frame_vector(spark):
    df = spark.createDataFrame([REPLY_ROW], schemas.CAPTURES)
    row = replies.encode_replies(df).first()
    assert row.frame == REPLY_VECTOR and row.frame_bytes == 184


def _frame(code=2, ttl=1):
    f = bytearray(PROBE_VECTOR)
    f[20] = ttl
    f[22] = code
    return bytes(f)


def test_decode_probe_payloads():
    assert wire.decode_probe_payload(b"")[1] is None
    frames, err = wire.decode_probe_payload(_frame() * 3)
    assert err is None and len(frames) == 3
    frames, err = wire.decode_probe_payload(_frame() + _frame(code=0) + _frame())
    assert err == "bad_protocol" and len(frames) == 0
    frames, err = wire.decode_probe_payload(_frame() + _frame(code=4))
    assert err == "bad_protocol" and len(frames) == 0
    frames, err = wire.decode_probe_payload(_frame() * 2 + _frame()[:30])
    assert err == "truncated" and len(frames) == 2
    bad_ptr = bytearray(_frame())
    bad_ptr[28] = 0x42
    frames, err = wire.decode_probe_payload(_frame() + bytes(bad_ptr))
    assert err == "bad_frame" and len(frames) == 0
    # Ten zero bytes: a one-segment frame of size 0 that is not a probe.
    frames, err = wire.decode_probe_payload(bytes(10))
    assert err in ("bad_frame", "truncated") and len(frames) == 0


def test_decode_probe_messages_rows(spark):
    rows = [(b"", _frame(ttl=1) + _frame(ttl=2), "probes", 0, 0),
            (b"", None, "probes", 0, 1),
            (b"", _frame() + _frame()[:10], "probes", 0, 2),
            (b"", b"", "probes", 0, 3)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, "
                                       "partition int, offset bigint")
    out = {r.offset: r for r in dispatch.decode_probe_messages(msgs).collect()}
    assert sorted(out) == [0, 2, 3]
    assert [p.ttl for p in out[0].probes] == [1, 2] and out[0].error is None
    assert out[0].probes[0].dst_addr == mapped("127.0.0.1")
    assert out[0].probes[0].protocol == "ICMP"
    assert out[2].n_probes == 1 and out[2].error == "truncated"
    assert out[3].n_probes == 0 and out[3].error is None


def test_reply_round_trip_and_faults(spark):
    r2 = dict(REPLY_ROW, agent_id="a-much-longer-agent-identifier", reply_mpls_labels=[
        (1, 2, False, 3), (4, 5, True, 6)], time_received_ns=-5)
    caps = spark.createDataFrame([REPLY_ROW, r2], schemas.CAPTURES)
    frames = [r.frame for r in replies.encode_replies(caps).collect()]
    payload = b"".join(frames)
    rows = [(b"", payload, "replies", 0, 0), (b"", payload + frames[0][:40], "replies", 0, 1),
            (b"", None, "replies", 0, 2), (b"", frames[0] + bytes([1]) + bytes(20), "replies", 0, 3)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, "
                                       "partition int, offset bigint")
    decoded = replies.decode_reply_messages(msgs).orderBy("offset", "frame_no").collect()
    first = [r for r in decoded if r.offset == 0]
    assert [r.agentId for r in first] == ["agent1", "a-much-longer-agent-identifier"]
    assert first[1].timeReceivedNs == -5
    assert [tuple(m) for m in first[1].replyMplsLabel] == [(1, 2, False, 3), (4, 5, True, 6)]
    assert first[0].probeDstAddr == mapped("198.51.100.7") and first[0].rtt == 123
    quarantine = {r.offset: r for r in replies.reply_decode_quarantine(msgs).collect()}
    assert (quarantine[1].reason, quarantine[1].frames_kept, quarantine[1].bad_bytes) == (
        "truncated", 2, 40)
    assert quarantine[2].reason == "null_value"
    assert (quarantine[3].reason, quarantine[3].frames_kept) == ("junk", 1)
    assert 0 not in quarantine


def test_messages_leave_before_their_second_is_read():
    # Made-up frames; one agent's second spans all batches but the last row.
    taken = []

    def batches():
        for i in range(50):
            taken.append(i)
            agents = ["a"] * 10 if i < 49 else ["a"] * 9 + ["b"]
            yield pa.RecordBatch.from_pydict(
                {"agent_id": agents, "bucket": [7] * 10, "frame": [bytes([i]) * 100] * 10})
    packed = replies._pack_sorted(384)(batches())
    first = next(packed)
    assert first.num_rows == 3 and taken == [0]
    rows = first.to_pylist() + [r for b in packed for r in b.to_pylist()]
    assert [(r["agent_id"], r["local_index"]) for r in rows] == [
        *(("a", i) for i in range(167)), ("b", 0)]
    assert [r["n_frames"] for r in rows] == [3] * 166 + [1, 1]
    assert b"".join(r["value"] for r in rows) == b"".join(bytes([i]) * 1000 for i in range(50))


def test_greedy_bounds():
    # Three 200-byte frames with a limit of 384 need three messages; an oversize frame
    # goes alone.
    assert replies._greedy_bounds(np.array([200, 200, 200]), 384) == [0, 1, 2]
    assert replies._greedy_bounds(np.array([100, 500, 100, 100]), 384) == [0, 1, 2]
    assert replies._greedy_bounds(np.array([192, 192, 1]), 384) == [0, 2]
    assert replies._greedy_bounds(np.array([], dtype=np.int64), 384) == []


def _greedy_by_frame(sizes, max_bytes):
    starts, used = [], 0
    for i, size in enumerate(sizes):
        if not starts or used + size > max_bytes:
            starts.append(i)
            used = size
        else:
            used += size
    return starts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 600), max_size=60), st.integers(48, 1000))
def test_greedy_bounds_against_frame_by_frame_packing(sizes, max_bytes):
    got = replies._greedy_bounds(np.array(sizes, dtype=np.int64), max_bytes)
    assert got == _greedy_by_frame(sizes, max_bytes)


def test_reply_dumps_read_as_messages(spark, scratch):
    frames = [r.frame for r in replies.encode_replies(
        spark.createDataFrame([REPLY_ROW, REPLY_ROW], schemas.CAPTURES)).collect()]
    # Two dump files made up for the test: two whole frames, and one frame cut short.
    with open(f"{scratch}/a.bin", "wb") as f:
        f.write(b"".join(frames))
    with open(f"{scratch}/b.bin", "wb") as f:
        f.write(frames[0][:50])
    from hopframe.sources import messages as msg
    dumps = msg.read_message_dumps(spark, scratch, glob="*.bin")
    assert dumps.columns == schemas.MESSAGES.fieldNames()
    assert [(r.offset, len(r.value)) for r in dumps.orderBy("offset").collect()] == [
        (0, 2 * len(frames[0])), (1, 50)]
    decoded = replies.decode_reply_messages(dumps).collect()
    assert [(r.offset, r.frame_no, r.agentId) for r in decoded] == [(0, 0, "agent1"),
                                                                      (0, 1, "agent1")]
    quarantine = replies.reply_decode_quarantine(dumps).collect()
    assert [(r.offset, r.reason, r.frames_kept) for r in quarantine] == [(1, "truncated", 0)]
