"""Declared schemas of the tables and streams the jobs read and write.

Addresses are BINARY of 16 bytes with IPv4 mapped as ``::ffff:a.b.c.d``. Unsigned wire
integers are widened (u8 and u16 to INT, u32 to BIGINT) so that TTL 255 and port 33434 fit.
"""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# Spark's Kafka source schema, with headers. Parquet message logs use the same layout.
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

PROBE = T.StructType([
    T.StructField("dst_addr", T.BinaryType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("protocol", T.StringType()),
])

MPLS_RAW = T.StructType([
    T.StructField("label", T.LongType()),
    T.StructField("exp", T.IntegerType()),
    T.StructField("sBit", T.BooleanType()),
    T.StructField("ttl", T.IntegerType()),
])

MPLS = T.StructType([
    T.StructField("label", T.LongType()),
    T.StructField("exp", T.IntegerType()),
    T.StructField("s_bit", T.BooleanType()),
    T.StructField("ttl", T.IntegerType()),
])

# The decoded reply feed: the 21 wire fields in camel case.
RAW_REPLY_FIELDS = [
    ("timeReceivedNs", T.LongType()),
    ("agentId", T.StringType()),
    ("replySrcAddr", T.BinaryType()),
    ("replyDstAddr", T.BinaryType()),
    ("replyId", T.IntegerType()),
    ("replySize", T.IntegerType()),
    ("replyTtl", T.IntegerType()),
    ("replyQuotedTtl", T.IntegerType()),
    ("replyProtocol", T.IntegerType()),
    ("replyIcmpType", T.IntegerType()),
    ("replyIcmpCode", T.IntegerType()),
    ("replyMplsLabel", T.ArrayType(MPLS_RAW)),
    ("probeSrcAddr", T.BinaryType()),
    ("probeDstAddr", T.BinaryType()),
    ("probeId", T.IntegerType()),
    ("probeSize", T.IntegerType()),
    ("probeTtl", T.IntegerType()),
    ("probeProtocol", T.IntegerType()),
    ("probeSrcPort", T.IntegerType()),
    ("probeDstPort", T.IntegerType()),
    ("rtt", T.IntegerType()),
]
RAW_REPLIES = T.StructType([T.StructField(n, t) for n, t in RAW_REPLY_FIELDS])

# Snake-case names of the same 21 fields, as stored and as captured.
REPLY_FIELDS = [
    ("time_received_ns", T.LongType()),
    ("agent_id", T.StringType()),
    ("reply_src_addr", T.BinaryType()),
    ("reply_dst_addr", T.BinaryType()),
    ("reply_id", T.IntegerType()),
    ("reply_size", T.IntegerType()),
    ("reply_ttl", T.IntegerType()),
    ("reply_quoted_ttl", T.IntegerType()),
    ("reply_protocol", T.IntegerType()),
    ("reply_icmp_type", T.IntegerType()),
    ("reply_icmp_code", T.IntegerType()),
    ("reply_mpls_labels", T.ArrayType(MPLS)),
    ("probe_src_addr", T.BinaryType()),
    ("probe_dst_addr", T.BinaryType()),
    ("probe_id", T.IntegerType()),
    ("probe_size", T.IntegerType()),
    ("probe_ttl", T.IntegerType()),
    ("probe_protocol", T.IntegerType()),
    ("probe_src_port", T.IntegerType()),
    ("probe_dst_port", T.IntegerType()),
    ("rtt", T.IntegerType()),
]

CAMEL_TO_SNAKE = {c: s for (c, _), (s, _) in zip(RAW_REPLY_FIELDS, REPLY_FIELDS)}

# The stored reply table: 23 columns plus the derived receive timestamp.
REPLIES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("time_inserted_ns", T.LongType()),
        T.StructField("time_received_ns", T.LongType()),
        T.StructField("time_received", T.TimestampType()),
    ]
    + [T.StructField(n, t) for n, t in REPLY_FIELDS[1:]]
)

# Sort key of the stored reply table inside each date partition.
REPLY_TABLE_KEY = [
    "time_received_ns", "agent_id", "probe_protocol", "probe_src_addr",
    "probe_dst_addr", "probe_src_port", "probe_dst_port", "probe_ttl",
]

CAPTURES = T.StructType(
    [
        T.StructField("agent_id", T.StringType()),
        T.StructField("interface", T.StringType()),
        T.StructField("capture_error", T.StringType()),
    ]
    + [T.StructField(n, t) for n, t in REPLY_FIELDS if n != "agent_id"]
)

BATCH_OUTCOMES = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("instance_id", T.IntegerType()),
    T.StructField("measurement_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sent", T.LongType()),
    T.StructField("end_of_measurement", T.BooleanType()),
])

SEND_OUTCOMES = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("instance_id", T.IntegerType()),
    T.StructField("measurement_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("packet", T.IntegerType()),
    T.StructField("sent", T.BooleanType()),
])

PROGRESS = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("instance_id", T.IntegerType()),
    T.StructField("measurement_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sent_probes", T.LongType()),
    T.StructField("is_complete", T.BooleanType()),
])

SEND_PLAN = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("instance_id", T.IntegerType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("measurement_id", T.StringType()),
    T.StructField("end_of_measurement", T.BooleanType()),
    T.StructField("seq", T.LongType()),
    T.StructField("packet", T.IntegerType()),
    T.StructField("dst_addr", T.BinaryType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("protocol", T.StringType()),
])
