"""Publish and ingest undo each other: captured replies, encoded, packed and decoded again.

Over every captured reply of the sf0.01 tables (and the small tables with nulls and
repeated rows, when present), the decoded frames of the packed messages equal the encodable
replies as a multiset, and each agent's messages hold its frames in order within the size
bound.
"""

import os

import pytest
from pyspark.sql import functions as F

from hopframe import schemas
from hopframe.operators import replies

MAX_BYTES = 4096


@pytest.fixture(params=["sf0.01", "odd"])
def captures(request, spark, data_dir):
    path = f"{data_dir}/{request.param}/captures.parquet"
    if not os.path.exists(path):
        pytest.skip(f"{path} is absent")
    return spark.read.parquet(path).where(F.col("capture_error").isNull())


def _fields(row):
    out = []
    for v in row:
        if isinstance(v, (bytearray, memoryview)):
            v = bytes(v)
        elif isinstance(v, list):
            v = tuple(tuple(x) for x in v)
        out.append(v)
    return tuple(out)


def test_reply_codec_round_trip(captures):
    frames = replies.encode_replies(captures).where(F.col("frame").isNotNull())
    # A small size bound so that buckets split into several messages.
    packed = replies.pack_replies(frames, max_bytes=MAX_BYTES).cache()
    messages = packed.select(F.lit("replies").alias("topic"), F.lit(0).alias("partition"),
                             F.col("message_index").alias("offset"), "value", "agent_id",
                             "n_frames", "n_bytes")
    decoded = replies.decode_reply_messages(messages)
    camel = [c for c, _ in schemas.RAW_REPLY_FIELDS]
    snake = [schemas.CAMEL_TO_SNAKE[c] for c in camel]
    # A missing MPLS stack is sent as an empty one.
    expected = [F.coalesce(F.col(s), F.array().cast(schemas.CAPTURES[s].dataType)).alias(c)
                if c == "replyMplsLabel" else F.col(s).alias(c) for s, c in zip(snake, camel)]
    want = sorted((_fields(r) for r in frames.select(*expected).collect()), key=repr)
    got = sorted((_fields(r) for r in decoded.select(*camel).collect()), key=repr)
    assert got == want
    assert replies.reply_decode_quarantine(messages).count() == 0
    for m in packed.collect():
        assert m.n_bytes == len(m.value)
        assert m.n_frames == 1 or m.n_bytes <= MAX_BYTES
    # Message numbers per agent are dense from 0.
    per_agent = packed.groupBy("agent_id").agg(F.count("*").alias("n"),
                                               F.max("message_index").alias("top"))
    assert all(r.top == r.n - 1 for r in per_agent.collect())
