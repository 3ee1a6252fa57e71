"""Replies: captured replies to reply messages (publish) and back to the stored table (ingest).

Publish: integrity filter per interface, merge of the interfaces, encode each reply as its
frame stamped with the agent id, pack frames into messages per agent and one-second bucket.
Ingest: decode every frame of the reply topic (Arrow, per message), normalize to the stored
table's columns, report messages that cannot be read to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hopframe import schemas
from hopframe.functions import times, wire
from hopframe.operators.fleet import group_interfaces
from hopframe.session import broadcast_if_small, checkpointed, new_work_dir

DEFAULT_MAX_BYTES = 990_000
DEFAULT_WAIT_MS = 1000


# --------------------------------------------------------------------------- normalize

def normalize_replies(raw: DataFrame, inserted_at_ns: int) -> DataFrame:
    """The stored table's columns from decoded replies; nothing is filtered.

    date is the UTC day of timeReceivedNs by integer floor division; time_received is that
    instant truncated to microseconds; time_inserted_ns is the parameter; other columns are
    renamed to snake case with values unchanged (rtt stays in tenths of a millisecond).
    """
    ns = F.col("timeReceivedNs")
    renamed = []
    for camel, snake in schemas.CAMEL_TO_SNAKE.items():
        if camel == "timeReceivedNs":
            continue
        c = F.col(camel)
        if camel == "replyMplsLabel":
            c = c.cast(T.ArrayType(schemas.MPLS))
        renamed.append(c.alias(snake))
    return raw.select(
        times.utc_date(ns).alias("date"),
        F.lit(inserted_at_ns).cast("long").alias("time_inserted_ns"),
        ns.alias("time_received_ns"),
        times.micros_timestamp(ns).alias("time_received"),
        *renamed,
    )


# --------------------------------------------------------------------------- integrity

def reply_is_well_formed(instance_id: Column) -> Column:
    """Default integrity test: the reply's four addresses are 16 bytes.

    The prober's own per-instance test (a checksum over the probe fields) is not part of
    this package; pass it to ``filter_valid_replies`` as ``is_valid``.
    """
    return ((F.octet_length("reply_src_addr") == 16) & (F.octet_length("reply_dst_addr") == 16)
            & (F.octet_length("probe_src_addr") == 16)
            & (F.octet_length("probe_dst_addr") == 16))


def filter_valid_replies(captures: DataFrame, normalized_instances: DataFrame,
                         is_valid: Callable[[Column], Column] = reply_is_well_formed,
                         keep_invalid: bool = False, bound: DataFrame | None = None,
                         extra_rows: int = 0) -> DataFrame:
    """Captured replies that pass the integrity test of any instance on their interface.

    Where the interface's first instance has integrity_check off, all replies pass. Replies on an
    interface no instance uses are invalid. With ``keep_invalid`` every row is kept, with a
    boolean ``valid`` column that is NULL on capture errors. The interface table is broadcast
    after a size check that counts ``bound`` plus ``extra_rows`` when given (the stored instance
    table and the extra fleet agents), else the interface table itself.
    """
    interfaces = broadcast_if_small(group_interfaces(normalized_instances), bound=bound,
                                    extra_rows=extra_rows)
    captured = F.col("capture_error").isNull()
    rows = captures if keep_invalid else captures.where(captured)
    joined = rows.join(interfaces, on=["agent_id", "interface"], how="left")
    valid = (F.when(F.col("instance_ids").isNull(), F.lit(False))
             .when(~F.col("integrity_check"), F.lit(True))
             .otherwise(F.exists("instance_ids", is_valid)))
    out = joined.withColumn("valid", F.when(captured, F.coalesce(valid, F.lit(False)))).drop(
        "instance_ids", "integrity_check")
    return out if keep_invalid else out.where("valid").drop("valid")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of feeds by column name; duplicates stay, no order across feeds."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


# --------------------------------------------------------------------------- encode

def encode_replies(replies: DataFrame, agent_col: str = "agent_id") -> DataFrame:
    """Add ``frame`` (the reply's wire frame stamped with its agent id) and ``frame_bytes``.

    A NULL MPLS stack encodes as an empty one; a reply with any other field missing, or an
    address that is not 16 bytes, cannot be encoded and gets a NULL frame.
    """
    stage = wire.reply_frame_columns(F.col(agent_col), F.col)
    df = replies
    for name, expr in stage.items():
        df = df.withColumn(name, expr)
    df = df.withColumn("frame", wire.reply_frame())
    return (df.drop(*stage.keys())
            .withColumn("frame_bytes", F.octet_length("frame").cast("int")))


# --------------------------------------------------------------------------- pack

PACKED_SCHEMA = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("local_index", T.LongType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("n_bytes", T.IntegerType()),
    T.StructField("value", T.BinaryType()),
])


# A packed message, or the part of one that lies in one partition.
FRAGMENTS = T.StructType([*PACKED_SCHEMA, T.StructField("part", T.IntegerType()),
                          T.StructField("whole", T.BooleanType())])
SUMMARY = T.StructType([
    T.StructField("agent_id", T.StringType()), T.StructField("bucket", T.LongType()),
    T.StructField("part", T.IntegerType()), T.StructField("alone", T.BooleanType()),
    *(T.StructField(n, T.ArrayType(T.LongType())) for n in ("ends", "opened", "left")),
    T.StructField("size", T.LongType())])


def _greedy_bounds(sizes: np.ndarray, max_bytes: int) -> list[int]:
    """Start index of each message: a message takes frames until the next would overflow.

    Works one message at a time, not one frame: over the prefix sums of the sizes, a
    binary search finds the last frame that still fits; a frame larger than the limit forms
    a message alone.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    starts = []
    i, n = 0, len(sizes)
    while i < n:
        starts.append(i)
        fit = int(np.searchsorted(ends, ends[i] + max_bytes, side="right")) - 1
        i = max(fit, i + 1)
    return starts


@dataclass
class Entry:
    """The message that earlier partitions left open for the first bucket of a partition."""

    index: int = 0
    held: int = 0


def _fit(ends: np.ndarray, held: int, max_bytes: int) -> int:
    """How many frames still fit into an open message of ``held`` bytes."""
    return int(np.searchsorted(ends, max_bytes - held, side="right")) - 1 if held else 0


def _summarize(max_bytes: int):
    """One row per partition of sorted frames: how its first and last buckets pass through.

    Where the first message of the partition's own begins depends on what was left open before,
    but only frames within one message's reach of the start come into question. For each of them,
    ``opened`` is the number of messages packed from there to the end of the bucket, and ``left``
    the size of the last one. ``alone`` says that the first bucket is also the last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        groups: list[list[np.ndarray]] = []
        for batch in batches:
            sizes = pc.binary_length(batch.column("frame")).to_numpy().astype(np.int64)
            keys = zip(batch.column("agent_id").to_pylist(), batch.column("bucket").to_pylist())
            at = 0
            for key, members in groupby(keys):
                n = sum(1 for _ in members)
                if key != last:
                    # Only the first and the latest bucket are kept.
                    groups, last = [*groups[:1], []], key
                    first = first or key
                groups[-1].append(sizes[at:at + n])
                at += n
        if first is None:
            return
        part, rows = TaskContext.get().partitionId(), []
        for key, alone, group in ((first, len(groups) == 1, groups[0]), (last, False, groups[-1])):
            ends = np.append(0, np.cumsum(np.concatenate(group)))
            # A bucket that ends or begins here is only entered at its first frame.
            reach = int(np.searchsorted(ends, max_bytes, side="right")) if alone else 1
            at = np.arange(min(max(reach, 1), len(ends) - 1))
            opened, going = np.ones(len(at), np.int64), np.arange(len(at))
            while len(going):
                after = np.maximum(np.searchsorted(ends, ends[at[going]] + max_bytes,
                                                   side="right") - 1, at[going] + 1)
                going, after = going[after < len(ends) - 1], after[after < len(ends) - 1]
                at[going] = after
                opened[going] += 1
            rows.append((*key, part, alone, ends[:len(at) + 1].tolist(), opened.tolist(),
                         (ends[-1] - ends[at]).tolist(), int(ends[-1])))
            if alone:
                break
        yield pa.RecordBatch.from_pylist(
            [dict(zip(SUMMARY.fieldNames(), r)) for r in rows], schema=to_arrow_schema(SUMMARY))
    return run


def _chain(max_bytes: int):
    """The entry of each partition whose first bucket began in an earlier one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, entry = None, Entry()
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["agent_id"], row["bucket"]) != key:
                    key, entry = (row["agent_id"], row["bucket"]), Entry()
                elif entry.held:
                    found.append((row["part"], entry.index, entry.held))
                    if not row["alone"]:
                        continue
                ends, held = np.array(row["ends"]), entry.held
                if held and held + row["size"] <= max_bytes:
                    entry = Entry(entry.index, held + row["size"])
                    continue
                start = _fit(ends, held, max_bytes)
                entry = Entry(entry.index + row["opened"][start] - (not held), row["left"][start])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)],
                names=["part", "index", "held"])
    return run


def _pack_sorted(max_bytes: int, part: int = 0, entry: Entry = Entry()):
    """Packs frames sorted by agent, bucket and order; holds one batch and one open message.

    A message that begins or ends with the partition may go on in another: it is not ``whole``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, index, before, held = None, entry.index, entry.held, []
        rows: list[tuple] = []

        def close(frames: list[bytes], whole: bool = True) -> None:
            nonlocal index, before
            if frames:
                value = b"".join(frames)
                rows.append((*key, index, len(frames), len(value), value, part,
                             whole and not before))
            index, before = index + 1, 0

        def packed() -> pa.RecordBatch:
            schema = to_arrow_schema(FRAGMENTS)
            columns = list(zip(*rows)) or [[]] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            frames = batch.column("frame").to_pylist()
            keys = zip(batch.column("agent_id").to_pylist(), batch.column("bucket").to_pylist())
            at = 0
            for group, members in groupby(keys):
                if group != key:
                    if held:
                        close(held)
                    if key:
                        index = before = 0
                    key, held = group, []
                n = sum(1 for _ in members)
                held += frames[at:at + n]
                at += n
                sizes = np.array([len(f) for f in held], np.int64)
                if before:
                    fit = _fit(np.append(0, np.cumsum(sizes)), before, max_bytes)
                    if fit == len(held):
                        continue
                    close(held[:fit])
                    held, sizes = held[fit:], sizes[fit:]
                starts = _greedy_bounds(sizes, max_bytes)
                for i, j in zip(starts, starts[1:]):
                    close(held[i:j])
                held = held[starts[-1]:]
            yield packed()
        if held:
            close(held, whole=False)
        yield packed()
    return run


def pack_replies(frames: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES,
                 wait_ms: int = DEFAULT_WAIT_MS) -> DataFrame:
    """Pack each agent's frames greedily into messages bounded by size and time bucket.

    Input columns: agent_id, time_received_ns, frame. Per agent, bucket is
    time_received_ns div (wait_ms * 10^6); inside a bucket frames are ordered by
    (time_received_ns, frame). A message collects frames until the next one would exceed
    ``max_bytes``; that frame opens the next message, and a frame larger than the limit
    forms a message alone. ``message_index`` counts from 0 per agent in (bucket, order).
    Rows without a frame (a reply with a missing field) or without a time are not packed.

    A group may have any size, such as all replies of an agent whose clock stands still: it is
    spread over as many tasks as its share of the frames.
    """
    return number_messages(pack_buckets(frames, max_bytes, wait_ms))


def pack_buckets(frames: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES,
                 wait_ms: int = DEFAULT_WAIT_MS) -> DataFrame:
    """The messages of ``pack_replies``, numbered within their bucket only, stored and read back."""
    # A reply with a missing field has no frame, and one without a time has no bucket.
    frames = frames.where(F.col("frame").isNotNull() & F.col("time_received_ns").isNotNull())
    order = ["agent_id", "bucket", "time_received_ns", "frame"]
    frames = frames.select(
        "agent_id", "time_received_ns", "frame",
        times.floor_div(F.col("time_received_ns"), wait_ms * 10**6).alias("bucket"))
    # Repeated frames may go to different ranges too. The ranges must stay as they are from here
    # on, which a checkpoint ensures even if an executor is lost.
    ranges = checkpointed(
        frames.withColumn("_hf_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_hf_tie").sortWithinPartitions(*order)
        .select("agent_id", "bucket", "frame"))
    passages = ranges.mapInArrow(_summarize(max_bytes), SUMMARY)
    entries = (passages.repartition("agent_id", "bucket")
               .sortWithinPartitions("agent_id", "bucket", "part")
               .mapInArrow(_chain(max_bytes), "part long, index long, held long").collect())
    opened = {r["part"]: Entry(r["index"], r["held"]) for r in entries}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        return _pack_sorted(max_bytes, part, opened.get(part, Entry()))(batches)

    path = new_work_dir(frames.sparkSession, "packed-replies")
    ranges.mapInArrow(pack, FRAGMENTS).write.parquet(path)
    packed = frames.sparkSession.read.schema(FRAGMENTS).parquet(path)
    columns = PACKED_SCHEMA.fieldNames()
    # At most two messages of a partition have parts elsewhere.
    joined = packed.where(~F.col("whole")).groupBy("agent_id", "bucket", "local_index").agg(
        F.sum("n_frames").cast("int").alias("n_frames"),
        F.sum("n_bytes").cast("int").alias("n_bytes"),
        F.expr("listagg(value, X'') WITHIN GROUP (ORDER BY part)").alias("value"))
    return packed.where("whole").select(columns).unionByName(joined.select(columns))


def number_messages(packed: DataFrame) -> DataFrame:
    """Number each agent's messages across buckets, by a prefix sum over counts per bucket.

    ``packed`` is read twice, the first time without its values.
    """
    counts = packed.groupBy("agent_id", "bucket").agg(F.count("*").alias("_hf_n"))
    base = counts.withColumn("_hf_base", F.coalesce(F.sum("_hf_n").over(
        Window.partitionBy("agent_id").orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_hf_n")
    return (packed.join(base, on=["agent_id", "bucket"], how="inner")
            .select("agent_id", (F.col("_hf_base") + F.col("local_index")).alias("message_index"),
                    "bucket", "n_frames", "n_bytes", "value"))


# --------------------------------------------------------------------------- decode

_KEYS = ["topic", "partition", "offset"]

DECODED_REPLY_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType()), T.StructField("frame_no", T.IntegerType())]
    + list(schemas.RAW_REPLIES.fields)
    + [T.StructField("fault", T.StringType()), T.StructField("frames_kept", T.IntegerType()),
       T.StructField("bad_bytes", T.IntegerType())])

_ARROW_INT = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64()}


def _binary_views(arr: pa.Array):
    """Zero-copy views of the values of an Arrow binary array (None for NULL)."""
    arr = arr.cast(pa.binary()) if arr.type != pa.binary() else arr
    if len(arr) == 0:
        return []
    validity = arr.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int32)[arr.offset:arr.offset + len(arr) + 1]
    data = arr.buffers()[2]
    mv = memoryview(data) if data is not None else memoryview(b"")
    return [mv[offsets[i]:offsets[i + 1]] if validity[i] else None for i in range(len(arr))]


def _reply_arrow_schema() -> pa.Schema:
    mpls = pa.list_(pa.struct([("label", pa.int64()), ("exp", pa.int32()),
                               ("sBit", pa.bool_()), ("ttl", pa.int32())]))
    fields = [("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
              ("frame_no", pa.int32())]
    for name, t in schemas.RAW_REPLY_FIELDS:
        if name == "replyMplsLabel":
            fields.append((name, mpls))
        elif isinstance(t, T.BinaryType):
            fields.append((name, pa.binary()))
        elif isinstance(t, T.StringType):
            fields.append((name, pa.string()))
        else:
            fields.append((name, _ARROW_INT[t]))
    fields += [("fault", pa.string()), ("frames_kept", pa.int32()), ("bad_bytes", pa.int32())]
    return pa.schema(fields)


def _decode_reply_batches(with_frames: bool):
    schema = _reply_arrow_schema()

    def run(batches):
        for batch in batches:
            views = _binary_views(batch.column("value"))
            topics = batch.column("topic").to_pylist()
            parts = batch.column("partition").to_pylist()
            offs = batch.column("offset").to_pylist()
            cols = {f.name: [] for f in schema}
            frame_parts = []
            for i, buf in enumerate(views):
                if buf is None:
                    fault, kept, bad = "null_value", 0, 0
                    starts, n_valid = [], 0
                else:
                    starts, reason, fault_pos = wire.walk_reply_frames(buf)
                    fields, n_valid = (wire.decode_reply_frames(buf, starts) if starts
                                       else ({}, 0))
                    if n_valid < len(starts):
                        reason, fault_pos = "junk", starts[n_valid]
                    fault, kept = reason, n_valid
                    bad = len(buf) - fault_pos if reason else 0
                    if with_frames and n_valid:
                        frame_parts.append((i, n_valid, fields))
                if fault is not None:
                    frame_parts.append((i, -1, (fault, kept, bad)))
            yield _assemble_reply_batch(schema, frame_parts, topics, parts, offs)

    return run


def _assemble_reply_batch(schema, parts, topics, partitions, offsets) -> pa.RecordBatch:
    key_idx, frame_no = [], []
    numeric = {n: [] for n, t in schemas.RAW_REPLY_FIELDS
               if not isinstance(t, (T.BinaryType, T.StringType, T.ArrayType))}
    addr_cols = ["replySrcAddr", "replyDstAddr", "probeSrcAddr", "probeDstAddr"]
    addrs = {c: [] for c in addr_cols}
    agent_data, agent_lens = [], []
    mpls_lens, mpls = [], {"label": [], "exp": [], "sBit": [], "ttl": []}
    faults, kept, bad = [], [], []
    for i, n, fields in parts:
        if n < 0:
            fault, k, b = fields
            key_idx.append(i)
            frame_no.append(-1)
            for c in numeric:
                numeric[c].append(np.zeros(1, dtype=np.int64))
            for c in addr_cols:
                addrs[c].append(None)
            agent_data.append(None)
            agent_lens.append(None)
            mpls_lens.append(None)
            faults.append(fault)
            kept.append(k)
            bad.append(b)
            continue
        key_idx.extend([i] * n)
        frame_no.extend(range(n))
        for c in numeric:
            numeric[c].append(fields[c])
        for c in addr_cols:
            addrs[c].append(fields[c])
        data, offs = fields["agentId"]
        agent_data.append(data)
        agent_lens.append(np.diff(offs))
        m = fields["mpls"]
        mpls_lens.append(np.diff(m["offsets"]))
        for c in mpls:
            mpls[c].append(m[c])
        faults.extend([None] * n)
        kept.extend([None] * n)
        bad.extend([None] * n)
    total = len(key_idx)
    is_status = np.array([f == -1 for f in frame_no], dtype=bool)
    valid_mask = pa.array(~is_status) if total else pa.array([], pa.bool_())

    def nullable(arr):
        return pc.if_else(valid_mask, arr, pa.nulls(total, arr.type)) if is_status.any() else arr

    columns = {
        "topic": pa.array([topics[i] for i in key_idx], pa.string()),
        "partition": pa.array([partitions[i] for i in key_idx], pa.int32()),
        "offset": pa.array([offsets[i] for i in key_idx], pa.int64()),
        "frame_no": nullable(pa.array(frame_no, pa.int32())),
    }
    arrow_types = {f.name: f.type for f in schema}
    for c, chunks in numeric.items():
        vals = np.concatenate(chunks) if chunks else np.zeros(0, dtype=np.int64)
        columns[c] = nullable(pa.array(vals.astype(arrow_types[c].to_pandas_dtype())))
    for c in addr_cols:
        columns[c] = _binary_from_chunks(addrs[c], 16)
    columns["agentId"] = _strings_from_chunks(agent_data, agent_lens)
    columns["replyMplsLabel"] = _mpls_from_chunks(mpls_lens, mpls, arrow_types["replyMplsLabel"])
    columns["fault"] = pa.array(faults, pa.string())
    columns["frames_kept"] = pa.array(kept, pa.int32())
    columns["bad_bytes"] = pa.array(bad, pa.int32())
    return pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema=schema)


def _binary_from_chunks(chunks, width):
    """Binary array from per-message flat chunks of fixed width; None stands for a NULL row."""
    values, valid, n = [], [], 0
    for ch in chunks:
        if ch is None:
            valid.append(np.zeros(1, dtype=bool))
            n += 1
        else:
            k = len(ch) // width
            values.append(ch)
            valid.append(np.ones(k, dtype=bool))
            n += k
    mask = np.concatenate(valid) if valid else np.zeros(0, dtype=bool)
    lens = np.where(mask, width, 0).astype(np.int32)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lens, out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.uint8)
    validity = pa.array(mask).buffers()[1] if not mask.all() else None
    return pa.Array.from_buffers(pa.binary(), n, [validity, pa.py_buffer(offsets),
                                                  pa.py_buffer(flat)])


def _strings_from_chunks(data_chunks, len_chunks):
    values, lens, mask = [], [], []
    for d, ln in zip(data_chunks, len_chunks):
        if d is None:
            lens.append(np.zeros(1, dtype=np.int64))
            mask.append(np.zeros(1, dtype=bool))
        else:
            values.append(d)
            lens.append(ln)
            mask.append(np.ones(len(ln), dtype=bool))
    ln = np.concatenate(lens) if lens else np.zeros(0, dtype=np.int64)
    m = np.concatenate(mask) if mask else np.zeros(0, dtype=bool)
    offsets = np.zeros(len(ln) + 1, dtype=np.int32)
    np.cumsum(ln, out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.uint8)
    validity = pa.array(m).buffers()[1] if not m.all() else None
    return pa.Array.from_buffers(pa.string(), len(ln), [validity, pa.py_buffer(offsets),
                                                        pa.py_buffer(flat)])


def _mpls_from_chunks(len_chunks, mpls, list_type):
    lens, mask = [], []
    for ln in len_chunks:
        if ln is None:
            lens.append(np.zeros(1, dtype=np.int64))
            mask.append(np.zeros(1, dtype=bool))
        else:
            lens.append(ln)
            mask.append(np.ones(len(ln), dtype=bool))
    ln = np.concatenate(lens) if lens else np.zeros(0, dtype=np.int64)
    m = np.concatenate(mask) if mask else np.zeros(0, dtype=bool)
    offsets = np.zeros(len(ln) + 1, dtype=np.int32)
    np.cumsum(ln, out=offsets[1:])

    def cat(c, dtype):
        return np.concatenate(mpls[c]) if mpls[c] else np.zeros(0, dtype=dtype)

    values = pa.StructArray.from_arrays(
        [pa.array(cat("label", np.int64)), pa.array(cat("exp", np.int32)),
         pa.array(cat("sBit", bool)), pa.array(cat("ttl", np.int32))],
        fields=list(list_type.value_type))
    mask_arr = pa.array(~m) if not m.all() else None
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=mask_arr)


def decode_reply_stream(messages: DataFrame, with_frames: bool = True) -> DataFrame:
    """Frames and faults of reply messages in one pass.

    Frame rows have ``frame_no >= 0``; each message that is NULL or cannot be read to the
    end also has one status row (``frame_no`` NULL) with ``fault``, ``frames_kept`` and
    ``bad_bytes``.
    """
    return messages.select("topic", "partition", "offset", "value").mapInArrow(
        _decode_reply_batches(with_frames), DECODED_REPLY_SCHEMA)


def decode_reply_messages(messages: DataFrame) -> DataFrame:
    """One typed row per whole reply frame of each message, in the feed's field names."""
    return (decode_reply_stream(messages).where(F.col("frame_no").isNotNull())
            .drop("fault", "frames_kept", "bad_bytes"))


def reply_decode_quarantine(messages: DataFrame) -> DataFrame:
    """Reply messages that could not be decoded to the end, with reason and kept frames.

    reason: 'null_value', 'truncated' (the value ends inside a frame announced by its
    segment table) or 'junk' (the remaining bytes do not start a single-segment reply).
    """
    return (decode_reply_stream(messages, with_frames=False)
            .where(F.col("frame_no").isNull())
            .select(*_KEYS, F.col("fault").alias("reason"), "frames_kept", "bad_bytes"))
