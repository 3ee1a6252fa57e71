"""Wire frames of probes and replies.

Frames use unpacked Cap'n Proto stream framing: a segment table (segment count minus one and
the segment size in 8-byte words, both u32), then a root struct pointer, the data section,
the pointer section and the pointed-to bodies. Integers are little-endian; addresses are 16
bytes in network order.

Encoders are Spark Column expressions (hex strings assembled and ``unhex``-ed once), so they
run inside whole-stage code generation. Decoders walk payloads with NumPy and are used from
``mapInArrow``: splitting a 1 MB payload with ``substring`` per frame costs far more.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Probe frame: 48 bytes. Segment table (1 segment of 5 words), root pointer (struct at offset
# 0 with 1 data word and 1 pointer), then the pointer to the 16-byte address list.
PROBE_FRAME_BYTES = 48
# Where in a frame the TTL lies.
PROBE_TTL_AT = 20
PROBE_HEAD_HEX = "0000000005000000" "0000000001000100"
PROBE_ADDR_POINTER_HEX = "0100000082000000"

# Protocol names and their wire codes (TCP is valid on the wire but never sent).
PROTOCOL_CODES = {"TCP": 0, "UDP": 1, "ICMP": 2, "ICMPv6": 3}
PROTOCOL_NAMES = ["TCP", "UDP", "ICMP", "ICMPv6"]

# Reply frame: root struct of 4 data words and 6 pointers.
REPLY_ROOT_HEX = "0000000004000600"


def _hex_bytes(x: Column, nbytes: int) -> Column:
    """Big-endian hex of the low ``nbytes`` bytes of an integer column."""
    if nbytes == 8:
        return F.lpad(F.hex(x.cast("long")), 16, "0")
    return F.lpad(F.hex(F.pmod(x.cast("long"), F.lit(1 << (8 * nbytes)))), 2 * nbytes, "0")


def le_hex(x: Column, nbytes: int) -> Column:
    """Little-endian hex of an integer column, wrapped to ``nbytes`` bytes."""
    h = _hex_bytes(x, nbytes)
    if nbytes == 1:
        return h
    return F.concat(*[h.substr(2 * i + 1, 2) for i in reversed(range(nbytes))])


def protocol_code(protocol: Column) -> Column:
    """Wire code of a protocol name; NULL for names outside UDP, ICMP, ICMPv6 and TCP."""
    expr = F.lit(None).cast("int")
    for name, code in PROTOCOL_CODES.items():
        expr = F.when(protocol == name, F.lit(code)).otherwise(expr)
    return expr


def probe_frame(dst_addr, src_port, dst_port, ttl, protocol) -> Column:
    """The 48-byte frame of one probe; NULL when the address is not 16 bytes."""
    c = [F.col(x) if isinstance(x, str) else x for x in (dst_addr, src_port, dst_port, ttl,
                                                          protocol)]
    addr, sport, dport, hops, proto = c
    frame = F.unhex(F.concat(
        F.lit(PROBE_HEAD_HEX), le_hex(sport, 2), le_hex(dport, 2), le_hex(hops, 1),
        F.lit("00"), le_hex(protocol_code(proto), 2), F.lit(PROBE_ADDR_POINTER_HEX),
        F.hex(addr)))
    return F.when(F.octet_length(addr) == 16, frame)


def _list_pointer(offset_words: Column, elem_size: int, count: Column) -> Column:
    return F.concat(le_hex(offset_words * 4 + 1, 4), le_hex(count * 8 + elem_size, 4))


def reply_frame_columns(agent_id: Column, r) -> dict[str, Column]:
    """Stage 1 of the reply encoder: word counts and hex pieces (see ``reply_frame``)."""
    mpls = F.coalesce(r("reply_mpls_labels"),
                      F.array().cast("array<struct<label:bigint,exp:int,s_bit:boolean,ttl:int>>"))
    return {
        "_hf_a": F.floor((F.octet_length(agent_id) + 8) / 8).cast("long"),
        "_hf_l": F.size(mpls).cast("long"),
        "_hf_agent": agent_id,
        "_hf_mpls": F.aggregate(
            mpls, F.lit(""),
            lambda acc, e: F.concat(acc, le_hex(e["label"], 4), le_hex(e["exp"], 1),
                                    F.when(e["s_bit"], F.lit("01")).otherwise(F.lit("00")),
                                    le_hex(e["ttl"], 1), F.lit("00"))),
        "_hf_data": F.concat(
            le_hex(r("time_received_ns"), 8), le_hex(r("reply_id"), 2),
            le_hex(r("reply_size"), 2), le_hex(r("reply_ttl"), 1),
            le_hex(r("reply_quoted_ttl"), 1), le_hex(r("reply_protocol"), 1),
            le_hex(r("reply_icmp_type"), 1), le_hex(r("reply_icmp_code"), 1),
            le_hex(r("probe_ttl"), 1), le_hex(r("probe_id"), 2), le_hex(r("probe_size"), 2),
            le_hex(r("probe_protocol"), 1), F.lit("00"), le_hex(r("probe_src_port"), 2),
            le_hex(r("probe_dst_port"), 2), le_hex(r("rtt"), 2), F.lit("0000")),
        "_hf_addr_ok": (F.octet_length(r("reply_src_addr")) == 16)
        & (F.octet_length(r("reply_dst_addr")) == 16)
        & (F.octet_length(r("probe_src_addr")) == 16)
        & (F.octet_length(r("probe_dst_addr")) == 16),
        "_hf_addrs": F.concat(F.hex(r("reply_src_addr")), F.hex(r("reply_dst_addr"))),
        "_hf_paddrs": F.concat(F.hex(r("probe_src_addr")), F.hex(r("probe_dst_addr"))),
    }


def reply_frame() -> Column:
    """Stage 2 of the reply encoder: the frame from the stage-1 columns.

    Layout: segment table, root pointer, 4 data words, 6 list pointers, then the bodies in
    pointer order: agent id text (NUL-terminated, padded to words), reply source and
    destination, MPLS list (tag word plus one word per entry), probe source and destination.
    Size: 168 + 8*ceil((len(agent_id)+1)/8) + 8*labels bytes.
    """
    a, l = F.col("_hf_a"), F.col("_hf_l")
    agent = F.col("_hf_agent")
    pointers = F.concat(
        _list_pointer(F.lit(5), 2, F.octet_length(agent) + 1),
        _list_pointer(a + 4, 2, F.lit(16)),
        _list_pointer(a + 5, 2, F.lit(16)),
        _list_pointer(a + 6, 7, l),
        _list_pointer(a + l + 6, 2, F.lit(16)),
        _list_pointer(a + l + 7, 2, F.lit(16)),
    )
    body = F.concat(
        F.rpad(F.hex(agent), (a * 16).cast("int"), "0"),
        F.col("_hf_addrs"),
        le_hex(l * 4, 4), F.lit("01000000"), F.col("_hf_mpls"),
        F.col("_hf_paddrs"),
    )
    frame = F.unhex(F.concat(F.lit("00000000"), le_hex(a + l + 20, 4), F.lit(REPLY_ROOT_HEX),
                             F.col("_hf_data"), pointers, body))
    return F.when(F.col("_hf_addr_ok") & agent.isNotNull(), frame)


# ---------------------------------------------------------------------------------------
# Decoders (NumPy, used inside mapInArrow tasks)
# ---------------------------------------------------------------------------------------

_PROBE_HEAD = np.frombuffer(bytes.fromhex(PROBE_HEAD_HEX), dtype=np.uint8)
_PROBE_ADDR_PTR = np.frombuffer(bytes.fromhex(PROBE_ADDR_POINTER_HEX), dtype=np.uint8)
_REPLY_ROOT = bytes.fromhex(REPLY_ROOT_HEX)


def frame_extent(buf: bytes, pos: int):
    """Bytes announced by the segment table at ``pos``: (segments, total), or None.

    None means the buffer ends inside the segment table itself.
    """
    rem = len(buf) - pos
    if rem < 4:
        return None
    count = struct.unpack_from("<I", buf, pos)[0] + 1
    header = (4 + 4 * count + 7) // 8 * 8
    if rem < header:
        return None
    sizes = np.frombuffer(buf, dtype="<u4", count=count, offset=pos + 4)
    return count, header + 8 * int(sizes.sum(dtype=np.int64))


def decode_probe_payload(buf: bytes):
    """Split one probe payload into frames.

    Returns ``(frames, error)``: ``frames`` is an (n, 48) uint8 array of the decoded frames
    and ``error`` is None, 'bad_protocol', 'bad_frame' or 'truncated'. Frames are read in
    order; the first bad whole frame rejects the message (no frames), a truncated tail keeps
    the whole frames before it.
    """
    n = len(buf)
    k = n // PROBE_FRAME_BYTES
    arr = np.frombuffer(buf, dtype=np.uint8, count=k * PROBE_FRAME_BYTES).reshape(
        k, PROBE_FRAME_BYTES)
    layout_ok = ((arr[:, 0:16] == _PROBE_HEAD).all(axis=1)
                 & (arr[:, 24:32] == _PROBE_ADDR_PTR).all(axis=1))
    code = arr[:, 22].astype(np.uint16) | (arr[:, 23].astype(np.uint16) << 8)
    good = layout_ok & (code >= 1) & (code <= 3)
    first_bad = k if good.all() else int(np.argmin(good))
    if first_bad < k:
        if layout_ok[first_bad]:
            return arr[:0], "bad_protocol"
        pos = first_bad * PROBE_FRAME_BYTES
    else:
        pos = k * PROBE_FRAME_BYTES
        if pos == n:
            return arr, None
    extent = frame_extent(buf, pos)
    if extent is None or extent[1] > n - pos:
        return arr[:first_bad], "truncated"
    return arr[:0], "bad_frame"


def probe_columns(frames: np.ndarray):
    """Typed probe columns of an (n, 48) frame array."""
    def u16(lo):
        return frames[:, lo].astype(np.int32) | (frames[:, lo + 1].astype(np.int32) << 8)

    return {
        "dst_addr": np.ascontiguousarray(frames[:, 32:48]).reshape(-1),
        "src_port": u16(16),
        "dst_port": u16(18),
        "ttl": frames[:, PROBE_TTL_AT].astype(np.int32),
        "code": frames[:, 22].astype(np.int32),
    }


def binary_array(flat: np.ndarray, width: int, n: int) -> pa.Array:
    """Arrow binary array of ``n`` fixed-width values stored back to back in ``flat``."""
    offsets = np.arange(0, (n + 1) * width, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets),
                                                  pa.py_buffer(np.ascontiguousarray(flat))])


def protocol_array(codes: np.ndarray) -> pa.Array:
    names = pa.array(PROTOCOL_NAMES, type=pa.string())
    return pa.DictionaryArray.from_arrays(pa.array(codes, type=pa.int32()),
                                          names).dictionary_decode()


def walk_reply_frames(buf: bytes):
    """Frame start positions of a reply payload, and the fault that ended the walk.

    Returns ``(starts, reason, fault_pos)``: reason is None when the payload is whole,
    'truncated' when it ends inside a frame announced by its segment table, or 'junk' when
    the bytes at ``fault_pos`` do not start a single-segment frame, or are too few for a
    segment table.
    """
    n = len(buf)
    pos = 0
    starts = []
    while pos < n:
        rem = n - pos
        if rem < 8:
            return starts, "junk", pos
        seg_minus_one, size = struct.unpack_from("<II", buf, pos)
        if seg_minus_one != 0:
            return starts, "junk", pos
        total = 8 + 8 * size
        if rem < total:
            return starts, "truncated", pos
        starts.append(pos)
        pos += total
    return starts, None, n


def _u32(b: np.ndarray, idx: np.ndarray) -> np.ndarray:
    return (b[idx].astype(np.int64) | (b[idx + 1].astype(np.int64) << 8)
            | (b[idx + 2].astype(np.int64) << 16) | (b[idx + 3].astype(np.int64) << 24))


def _u16(b: np.ndarray, idx: np.ndarray) -> np.ndarray:
    return (b[idx].astype(np.int32) | (b[idx + 1].astype(np.int32) << 8))


def gather_ranges(b: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Concatenate ``b[s:s+l]`` for all ranges; returns (bytes, int32 offsets)."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total == 0:
        return np.zeros(0, dtype=np.uint8), offsets.astype(np.int32)
    idx = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
    return b[idx], offsets.astype(np.int32)


def decode_reply_frames(buf: bytes, starts: list):
    """Decode the frames at ``starts`` by following their pointers.

    Returns ``(fields, n_valid)``: the typed columns of the first ``n_valid`` frames, which
    are the frames before the first one whose root or list pointers are not those of a
    reply (wrong kind, element size, count or out of bounds).
    """
    b = np.frombuffer(buf, dtype=np.uint8)
    s = np.asarray(starts, dtype=np.int64)
    seg = s + 8
    seg_words = _u32(b, s + 4)
    end = seg + 8 * seg_words
    ok = seg_words >= 11
    root_ok = np.ones(len(s), dtype=bool)
    for i, byte in enumerate(_REPLY_ROOT):
        root_ok &= np.where(ok, b[np.minimum(seg + i, len(b) - 1)] == byte, False)
    ok &= root_ok

    def pointer(i):
        at = seg + 48 + 8 * i - 8  # pointer i sits at segment word 5 + i
        at = np.minimum(at, len(b) - 8)
        w0, w1 = _u32(b, at), _u32(b, at + 4)
        kind = w0 & 3
        off = (w0 >> 2).astype(np.int64)
        off = np.where(off >= (1 << 29), off - (1 << 30), off)
        target = at + 8 + 8 * off
        return kind, target, w1 & 7, w1 >> 3

    fields = {}
    targets = {}
    for i, name in enumerate(["agent", "rsrc", "rdst", "mpls", "psrc", "pdst"]):
        kind, target, esize, count = pointer(i)
        if name == "agent":
            ok &= (kind == 1) & (esize == 2) & (count >= 1) & (target >= seg) & (
                target + count <= end)
        elif name == "mpls":
            ok &= (kind == 1) & (esize == 7) & (target >= seg) & (target + 8 + 8 * count <= end)
        else:
            ok &= (kind == 1) & (esize == 2) & (count == 16) & (target >= seg) & (
                target + 16 <= end)
        targets[name] = (np.where(ok, target, seg), np.where(ok, count, 0))
    # MPLS tag word: element count in the offset field, 1 data word, no pointers.
    mt, mwords = targets["mpls"]
    tag0 = _u32(b, np.minimum(mt, len(b) - 8))
    tag1 = _u32(b, np.minimum(mt + 4, len(b) - 4))
    n_labels = tag0 >> 2
    ok &= ((tag0 & 3) == 0) & (tag1 == 1) & (n_labels == mwords)
    n_valid = len(s) if ok.all() else int(np.argmin(ok))
    s, seg = s[:n_valid], seg[:n_valid]
    d = seg + 8  # data section
    fields["timeReceivedNs"] = (_u32(b, d) | (_u32(b, d + 4) << 32)).astype(np.int64)
    fields["replyId"] = _u16(b, d + 8)
    fields["replySize"] = _u16(b, d + 10)
    fields["replyTtl"] = b[d + 12].astype(np.int32)
    fields["replyQuotedTtl"] = b[d + 13].astype(np.int32)
    fields["replyProtocol"] = b[d + 14].astype(np.int32)
    fields["replyIcmpType"] = b[d + 15].astype(np.int32)
    fields["replyIcmpCode"] = b[d + 16].astype(np.int32)
    fields["probeTtl"] = b[d + 17].astype(np.int32)
    fields["probeId"] = _u16(b, d + 18)
    fields["probeSize"] = _u16(b, d + 20)
    fields["probeProtocol"] = b[d + 22].astype(np.int32)
    fields["probeSrcPort"] = _u16(b, d + 24)
    fields["probeDstPort"] = _u16(b, d + 26)
    fields["rtt"] = _u16(b, d + 28)
    at, cnt = targets["agent"]
    fields["agentId"] = gather_ranges(b, at[:n_valid], cnt[:n_valid] - 1)
    for name, col in [("rsrc", "replySrcAddr"), ("rdst", "replyDstAddr"),
                      ("psrc", "probeSrcAddr"), ("pdst", "probeDstAddr")]:
        t = targets[name][0][:n_valid]
        fields[col] = b[t[:, None] + np.arange(16)].reshape(-1)
    labels = n_labels[:n_valid]
    words, loff = gather_ranges(b, mt[:n_valid] + 8, 8 * labels)
    w = words.reshape(-1, 8)
    fields["mpls"] = {
        "offsets": (loff // 8).astype(np.int32),
        "label": (w[:, 0].astype(np.int64) | (w[:, 1].astype(np.int64) << 8)
                  | (w[:, 2].astype(np.int64) << 16) | (w[:, 3].astype(np.int64) << 24)),
        "exp": w[:, 4].astype(np.int32),
        "sBit": (w[:, 5] & 1).astype(bool),
        "ttl": w[:, 6].astype(np.int32),
    }
    return fields, n_valid
