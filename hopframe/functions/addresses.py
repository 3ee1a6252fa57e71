"""IP address expressions, evaluated inside Spark (no Python UDF).

Spark has no IP type, so addresses are handled as text, as 16-byte BINARY and as upper-case
hex strings (8 hex digits for IPv4, 32 for IPv6). Parsing is strict: plain dotted IPv4 with
no leading zeros, and IPv6 text with at most one ``::`` and an optional dotted IPv4 tail. Zone
ids, brackets, netmasks and surrounding spaces are rejected.

The helpers add columns in stages (``with_*`` functions). Each stage refers to the previous
one several times, so Spark keeps the stages as separate projections instead of inlining one
very large expression tree.

Patterns end in ``\\z`` (the end of the text), not ``$``, which in Java regular expressions
also matches before a final line break.

Prefix containment compares the first ``length`` bits of two hex strings: whole hex digits
by substring and the partial digit by an XOR, so it needs no 128-bit arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_H = r"[0-9a-fA-F]{1,4}"
_V6_FULL = rf"^({_H}:){{7}}{_H}\z"
_V6_SHORT = rf"^({_H}(:{_H})*)?::({_H}(:{_H})*)?\z"


def _ipv6_regex() -> str:
    """One regex for IPv6 text: eight groups, or '::' standing for at least one zero group,
    optionally ending in a dotted IPv4 address that counts as two groups."""
    h = "[0-9a-fA-F]{1,4}"
    alts = [rf"{h}(?::{h}){{7}}", rf"(?:{h}:){{6}}{_IPV4}"]
    for head in range(0, 8):
        lead = "" if head == 0 else rf"{h}(?::{h}){{{head - 1}}}"
        room = 7 - head
        tail = "" if room == 0 else rf"(?:{h}(?::{h}){{0,{room - 1}}})?"
        alts.append(lead + "::" + tail)
    for head in range(0, 6):
        lead = "" if head == 0 else rf"{h}(?::{h}){{{head - 1}}}"
        alts.append(lead + "::" + rf"(?:{h}:){{0,{5 - head}}}" + _IPV4)
    return "^(?:" + "|".join(alts) + r")\z"


IPV4_TEXT = rf"^{_IPV4}\z"
IPV6_TEXT = _ipv6_regex()


def is_address_text(text) -> Column:
    """True for plain IPv4 or IPv6 text (one regex each; cheap to inline anywhere)."""
    t = _col(text)
    return F.coalesce(t.rlike(IPV4_TEXT) | t.rlike(IPV6_TEXT), F.lit(False))


# The first 12 bytes of an IPv4-mapped IPv6 address, as hex.
MAPPED_V4_HEX = "00000000000000000000FFFF"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_hex(text) -> Column:
    """8 hex digits of a strict dotted IPv4 text, else NULL."""
    t = _col(text)
    parts = F.split(t, r"\.")
    octets = [F.lpad(F.hex(F.try_element_at(parts, F.lit(i + 1)).try_cast("int")), 2, "0")
              for i in range(4)]
    return F.when(t.rlike(IPV4_TEXT), F.concat(*octets))


def _v6_plain_text(t: Column) -> Column:
    """IPv6 text with a dotted IPv4 tail rewritten as two hex groups."""
    head = F.regexp_extract(t, rf"^(.*:){_IPV4}\z", 1)
    v4 = ipv4_hex(F.regexp_extract(t, rf"^.*:({_IPV4})\z", 1))
    return F.when(t.rlike(rf":{_IPV4}\z"),
                  F.concat(head, v4.substr(1, 4), F.lit(":"), v4.substr(5, 4))).otherwise(t)


def _v6_hex_from_plain(s: Column) -> Column:
    """32 hex digits of IPv6 text without a dotted tail, or NULL.

    Groups are padded to four digits by three regex passes; then '::' is replaced by as
    many zero groups as are missing and the colons are removed. The expression stays
    small, so it compiles even after Spark inlines it into filters and aggregations.
    """
    padded = s
    for digits in (3, 2, 1):
        padded = F.regexp_replace(padded, rf"(^|:)([0-9a-fA-F]{{{digits}}})(?=:|\z)",
                                  "$1" + "0" * (4 - digits) + "$2")
    present = F.floor(F.length(F.regexp_replace(padded, ":", "")) / 4).cast("int")
    expanded = F.replace(padded, F.lit("::"),
                         F.concat(F.lit(":"), F.repeat(F.lit("0000:"), 8 - present)))
    valid = s.rlike(_V6_FULL) | (s.rlike(_V6_SHORT) & (present <= 7))
    return F.when(valid, F.upper(F.regexp_replace(expanded, ":", "")))


def with_ip_hex(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``{name}_hex4`` (IPv4 text) and ``{name}_hex6`` (IPv6 text) hex columns.

    At most one of the two is non-NULL; both are NULL for text that is not an address.
    """
    plain = f"_hf_{name}_plain"
    return (df
            .withColumn(f"{name}_hex4", ipv4_hex(F.col(text_col)))
            .withColumn(plain, F.when(F.col(f"{name}_hex4").isNull(),
                                      _v6_plain_text(F.col(text_col))))
            .withColumn(f"{name}_hex6", _v6_hex_from_plain(F.col(plain)))
            .drop(plain))


def family_of(hex4: Column, hex6: Column) -> Column:
    """4, 6 or NULL from the two hex columns of ``with_ip_hex``."""
    return F.when(hex4.isNotNull(), F.lit(4)).when(hex6.isNotNull(), F.lit(6))


def address_of(hex4: Column, hex6: Column) -> Column:
    """16-byte address from the two hex columns; IPv4 is mapped into IPv6."""
    return F.unhex(F.coalesce(F.concat(F.lit(MAPPED_V4_HEX), hex4), hex6))


def with_text_address(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the 16-byte address of a text column (NULL when the text is not an address)."""
    n = f"_hf_{out_col}"
    return (with_ip_hex(df, text_col, n)
            .withColumn(out_col, address_of(F.col(f"{n}_hex4"), F.col(f"{n}_hex6")))
            .drop(f"{n}_hex4", f"{n}_hex6"))


def address_family(addr) -> Column:
    """4 for a mapped 16-byte address, 6 for other 16-byte values, NULL for other lengths."""
    a = _col(addr)
    return F.when(F.octet_length(a) == 16, F.when(
        F.hex(a).substr(1, 24) == MAPPED_V4_HEX, F.lit(4)).otherwise(F.lit(6)))


def with_address_text(df: DataFrame, addr_col: str, out_col: str) -> DataFrame:
    """Add display text: dotted decimal for mapped IPv4, else the RFC 5952 shortest form.

    Values that are not 16 bytes give NULL.
    """
    h, s, c = f"_hf_{out_col}_h", f"_hf_{out_col}_s", f"_hf_{out_col}_c"
    hx = F.col(h)
    groups = [F.lower(F.conv(hx.substr(1 + 4 * i, 4), 16, 16)) for i in range(8)]
    sc = F.col(s)
    # The longest run of two or more zero groups becomes '::'; instr finds the first run of a
    # length, and the chain tests the longest runs first.
    compressed = sc
    for k in range(2, 9):
        pat = ":" + ":".join(["0"] * k) + ":"
        p = F.instr(sc, pat)
        compressed = F.when(p > 0, F.overlay(sc, F.lit("::"), p, F.lit(len(pat)))).otherwise(
            compressed)
    cc = F.col(c)
    # Drop the sentinel colons unless they belong to a leading or trailing '::'.
    no_head = F.when(cc.startswith("::"), cc).otherwise(cc.substr(2, 64))
    no_tail = F.when(no_head.endswith("::"), no_head).otherwise(
        no_head.substr(F.lit(1), F.length(no_head) - 1))
    dotted = F.concat_ws(".", *[F.conv(hx.substr(25 + 2 * i, 2), 16, 10) for i in range(4)])
    return (df
            .withColumn(h, F.when(F.octet_length(addr_col) == 16, F.lower(F.hex(addr_col))))
            .withColumn(s, F.concat(F.lit(":"), F.concat_ws(":", *groups), F.lit(":")))
            .withColumn(c, compressed)
            .withColumn(out_col, F.when(hx.isNull(), F.lit(None).cast("string"))
                        .when(hx.substr(1, 24) == MAPPED_V4_HEX.lower(), dotted)
                        .otherwise(no_tail))
            .drop(h, s, c))


def with_prefix(df: DataFrame, text_col: str, family: int, name: str) -> DataFrame:
    """Parse 'ADDRESS/LENGTH' of one family into ``{name}_ok``, ``{name}_hex``, ``{name}_len``.

    Host bits are allowed; any space makes the prefix invalid; the length must be within
    0..32 for IPv4 and 0..128 for IPv6.
    """
    t = F.col(text_col)
    a = f"_hf_{name}_addr"
    shaped = F.coalesce(t.rlike(r"^[^/\s]+/[0-9]{1,3}\z"), F.lit(False))
    length = F.regexp_extract(t, r"/([0-9]{1,3})\z", 1).try_cast("int")
    df = df.withColumn(a, F.when(shaped, F.regexp_extract(t, r"^([^/]+)/", 1)))
    if family == 4:
        df = df.withColumn(f"{name}_hex", ipv4_hex(F.col(a)))
        max_len = 32
    else:
        df = (df.withColumn(f"{a}_plain", _v6_plain_text(F.col(a)))
              .withColumn(f"{name}_hex", _v6_hex_from_plain(F.col(f"{a}_plain")))
              .drop(f"{a}_plain"))
        max_len = 128
    ok = F.coalesce(F.col(f"{name}_hex").isNotNull() & (length <= max_len), F.lit(False))
    return (df.withColumn(f"{name}_ok", ok)
            .withColumn(f"{name}_len", F.when(F.col(f"{name}_ok"), length))
            .withColumn(f"{name}_hex", F.when(F.col(f"{name}_ok"), F.col(f"{name}_hex")))
            .drop(a))


def hex_prefix_match(addr_hex, prefix_hex, length) -> Column:
    """True when the first ``length`` bits of two equal-width hex strings agree."""
    a, p, n = _col(addr_hex), _col(prefix_hex), _col(length)
    whole = F.floor(n / 4).cast("int")
    rest = n - whole * 4
    same_whole = a.substr(F.lit(1), whole) == p.substr(F.lit(1), whole)
    da = F.conv(a.substr(whole + 1, F.lit(1)), 16, 10).try_cast("int")
    dp = F.conv(p.substr(whole + 1, F.lit(1)), 16, 10).try_cast("int")
    # The partial digit agrees on its top ``rest`` bits when the XOR is below 2^(4-rest).
    same_part = (rest == 0) | (da.bitwiseXOR(dp) < F.pow(F.lit(2), 4 - rest).cast("int"))
    return same_whole & same_part


def verdict(ip_hex4, ip_hex6, v4_given, v4_ok, v4_hex, v4_len,
            v6_given, v6_ok, v6_hex, v6_len) -> Column:
    """Verdict of one source address against the prefix of its own family.

    First that applies: invalid_ip, no_prefix_for_family, invalid_prefix, outside_prefix,
    ok. The other family's prefix is never examined.
    """
    is4 = _col(ip_hex4).isNotNull()
    is6 = ~is4 & _col(ip_hex6).isNotNull()
    inside = F.when(is4, hex_prefix_match(ip_hex4, v4_hex, v4_len)).otherwise(
        hex_prefix_match(ip_hex6, v6_hex, v6_len))
    return (F.when(~is4 & ~is6, F.lit("invalid_ip"))
            .when((is4 & ~_col(v4_given)) | (is6 & ~_col(v6_given)),
                  F.lit("no_prefix_for_family"))
            .when((is4 & ~_col(v4_ok)) | (is6 & ~_col(v6_ok)), F.lit("invalid_prefix"))
            .when(~F.coalesce(inside, F.lit(False)), F.lit("outside_prefix"))
            .otherwise(F.lit("ok")))


def with_prefix_columns(df: DataFrame, v4_col: str, v6_col: str, name: str) -> DataFrame:
    """Parse both prefixes of an instance row into ``{name}4_*`` and ``{name}6_*`` columns."""
    df = with_prefix(df, v4_col, 4, f"{name}4")
    df = with_prefix(df, v6_col, 6, f"{name}6")
    return (df.withColumn(f"{name}4_given", F.col(v4_col).isNotNull())
            .withColumn(f"{name}6_given", F.col(v6_col).isNotNull()))


def with_source_verdict(df: DataFrame, ip_col: str, v4_col: str, v6_col: str,
                        out_col: str = "verdict") -> DataFrame:
    """Add the verdict of ``ip_col`` against the prefixes in ``v4_col`` and ``v6_col``."""
    n = f"_hf_{out_col}"
    df = with_ip_hex(df, ip_col, f"{n}_ip")
    df = with_prefix_columns(df, v4_col, v6_col, f"{n}_p")

    def c(suffix):
        return F.col(f"{n}_{suffix}")

    df = df.withColumn(out_col, verdict(
        c("ip_hex4"), c("ip_hex6"),
        c("p4_given"), c("p4_ok"), c("p4_hex"), c("p4_len"),
        c("p6_given"), c("p6_ok"), c("p6_hex"), c("p6_len")))
    return df.drop(*[x for x in df.columns if x.startswith(n + "_")])
