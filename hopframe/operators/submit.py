"""Submit: probe files and target lists become ordered, addressed probe messages.

Probe frames have a fixed size (48 bytes), so greedy packing is arithmetic: with
``q = max_bytes div 48`` frames per message, probe ``seq`` goes to message ``seq div q``.
No window is needed and a submission of any size spreads over many tasks; each message is
assembled by ``listagg`` over at most ``q`` frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopframe.functions import wire
from hopframe.session import broadcast_if_small
from hopframe.sources import probe_files
from hopframe.operators.targets import expand_targets

DEFAULT_MAX_BYTES = 990_000
DEFAULT_TOPIC = "probes"


def frames_per_message(max_bytes: int) -> int:
    if max_bytes < wire.PROBE_FRAME_BYTES:
        raise ValueError(f"max_bytes must be at least {wire.PROBE_FRAME_BYTES}, got {max_bytes}")
    return max_bytes // wire.PROBE_FRAME_BYTES


def encode_probes(probes: DataFrame) -> DataFrame:
    """Add ``frame``, the 48-byte wire frame of each probe row."""
    return probes.withColumn("frame", wire.probe_frame("dst_addr", "src_port", "dst_port",
                                                       "ttl", "protocol"))


def valid_requests(requests: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Requests whose target list parses."""
    targets = expand_targets(requests) if targets is None else targets
    bad = targets.where(F.col("error").isNotNull()).select("request_id")
    return requests.join(bad, on="request_id", how="left_anti")


def requested_frames(requests: DataFrame, frames: DataFrame,
                     bound: DataFrame | None = None) -> DataFrame:
    """Frames of the probe files that some request names: (file, seq, frame).

    ``bound`` is the stored requests table when ``requests`` is derived from it; its row
    count is the size check for broadcasting the requests.
    """
    files = broadcast_if_small(requests.select(F.col("probe_file").alias("file")), bound=bound)
    return frames.join(files, on="file", how="left_semi").select("file", "seq", "frame")


def for_each_request(messages: DataFrame, requests: DataFrame,
                     bound: DataFrame | None = None) -> DataFrame:
    """The messages of each request's probe file: ``file`` becomes ``request_id``."""
    reqs = broadcast_if_small(requests.select("request_id", F.col("probe_file").alias("file")),
                              bound=bound)
    return messages.join(reqs, on="file", how="inner").select(
        "request_id", *[c for c in messages.columns if c != "file"])


def pack_probes(frames: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES,
                by: str = "file") -> DataFrame:
    """Pack the frames of each ``by`` greedily, in ``seq`` order, into messages.

    A message closes when the next frame would exceed ``max_bytes``; an exact fit stays.
    Output: ``by``, message_index, n_records, value. No frames give no message. A probe file is
    packed once, however many requests send it; see ``for_each_request``.
    """
    q = frames_per_message(max_bytes)
    return (frames
            .withColumn("message_index", F.floor(F.col("seq") / F.lit(q)).cast("int"))
            .groupBy(by, "message_index")
            .agg(F.count("*").cast("int").alias("n_records"),
                 F.expr("listagg(frame, X'') WITHIN GROUP (ORDER BY seq)").alias("value")))


def last_message_index(frames: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Per probe file, the index of its last message: (file, last_index)."""
    q = frames_per_message(max_bytes)
    return (frames.groupBy("file").agg(F.max("seq").alias("_hf_max"))
            .select("file", F.floor(F.col("_hf_max") / F.lit(q)).cast("int")
                    .alias("last_index")))


def mark_measurement_end(messages: DataFrame, last_index: DataFrame,
                         bound: DataFrame | None = None) -> DataFrame:
    """Add ``end_of_measurement``: true exactly on the last message of each probe file.

    ``last_index`` has one row per requested file; ``bound`` (the requests table) sizes it.
    """
    return (messages.join(broadcast_if_small(last_index, bound=bound), on="file", how="left")
            .withColumn("end_of_measurement", F.col("message_index") == F.col("last_index"))
            .drop("last_index"))


def _utf8(c):
    return F.encode(c, "UTF-8")


def target_headers(targets: DataFrame) -> DataFrame:
    """Per valid request, its target headers in position order.

    Each header has key ``agent_id`` and value the JSON ``{"src_ip":"ADDRESS"}`` with the
    address text as given. Columns: request_id, measurement_id, targets (array of
    struct<agent_id, src_ip>), target_headers.
    """
    valid = targets.where(F.col("error").isNull())
    grouped = valid.groupBy("request_id", "measurement_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "agent_id", "src_ip")))
        .alias("targets"))
    return grouped.withColumn("target_headers", F.transform(
        "targets", lambda t: F.struct(
            t["agent_id"].alias("key"),
            _utf8(F.to_json(F.struct(t["src_ip"].alias("src_ip")))).alias("value"))))


def attach_headers(messages: DataFrame, headers: DataFrame, embed: bool = False,
                   bound: DataFrame | None = None) -> DataFrame:
    """Add ``headers``: target headers, then ``measurement_id`` if any, then the end flag.

    ``messages`` needs request_id and end_of_measurement; ``headers`` is ``target_headers``
    (one row per request, sized by ``bound``, the requests table, when given). With
    ``embed`` the measurement id and the end flag (a JSON boolean) are also put inside each
    target's JSON.
    """
    joined = messages.join(broadcast_if_small(headers, bound=bound), on="request_id",
                           how="inner")
    eom = F.col("end_of_measurement")
    if embed:
        per_target = F.transform("targets", lambda t: F.struct(
            t["agent_id"].alias("key"),
            _utf8(F.to_json(F.struct(t["src_ip"].alias("src_ip"),
                                     F.col("measurement_id").alias("measurement_id"),
                                     eom.alias("end_of_measurement")),
                            {"ignoreNullFields": "false"})).alias("value")))
    else:
        per_target = F.col("target_headers")
    header_type = "array<struct<key:string,value:binary>>"
    mid = F.when(F.col("measurement_id").isNotNull(), F.array(F.struct(
        F.lit("measurement_id").alias("key"), _utf8(F.col("measurement_id")).alias("value")))
    ).otherwise(F.array().cast(header_type))
    end = F.array(F.struct(F.lit("end_of_measurement").alias("key"),
                           _utf8(F.when(eom, F.lit("true")).otherwise(F.lit("false")))
                           .alias("value")))
    return (joined.withColumn("headers", F.concat(per_target.cast(header_type),
                                                  mid.cast(header_type), end))
            .drop("targets", "target_headers"))


def submit_probes(requests: DataFrame, probe_lines: DataFrame,
                  max_bytes: int = DEFAULT_MAX_BYTES, topic: str = DEFAULT_TOPIC,
                  embed: bool = False):
    """Turn submissions into the ordered probe messages a client publishes.

    Returns ``(messages, rejections)``. A request is submitted only if its target list
    parses and its whole probe file reads cleanly (every line is checked before anything is
    published). ``messages``: request_id, measurement_id, message_index, n_records, key
    (empty), value, topic, headers, end_of_measurement. ``rejections``: request_id, stage
    ('targets' or 'probe_file'), reason, record_no.
    """
    targets = expand_targets(requests)
    ok_requests = valid_requests(requests, targets)
    checked = probe_files.check_probe_lines(probe_lines)
    errors = probe_files.file_errors(checked)
    probes = probe_files.read_probe_files(probe_lines, mode="fail")
    frames = requested_frames(ok_requests, encode_probes(probes), bound=requests)
    messages = mark_measurement_end(pack_probes(frames, max_bytes),
                                    last_message_index(frames, max_bytes), bound=requests)
    messages = for_each_request(messages, ok_requests, bound=requests)
    messages = attach_headers(messages, target_headers(targets), embed=embed, bound=requests)
    messages = messages.select(
        "request_id", "measurement_id", "message_index", "n_records",
        F.lit(b"").cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        "headers", "end_of_measurement")
    target_rejections = targets.where(F.col("error").isNotNull()).select(
        "request_id", F.lit("targets").alias("stage"), F.col("error").alias("reason"),
        F.lit(None).cast("long").alias("record_no"))
    file_rejections = (ok_requests.select("request_id", F.col("probe_file").alias("file"))
                       .join(errors, on="file", how="inner")
                       .select("request_id", F.lit("probe_file").alias("stage"), "reason",
                               F.col("error_record_no").alias("record_no")))
    return messages, target_rejections.unionByName(file_rejections)


def submission_summary(messages: DataFrame) -> DataFrame:
    """Per submitted request: topic, measurement id, message and probe counts."""
    return (messages.groupBy("request_id", "topic", "measurement_id")
            .agg(F.count("*").alias("n_messages"), F.sum("n_records").alias("n_probes"))
            .select("request_id", "topic", "measurement_id", "n_messages", "n_probes"))
