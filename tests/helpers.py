import ipaddress


def mapped(text: str) -> bytes:
    """16-byte address of a text, IPv4 mapped into IPv6."""
    a = ipaddress.ip_address(text)
    if a.version == 4:
        return b"\0" * 10 + b"\xff\xff" + a.packed
    return a.packed
