"""A small, independent protobuf wire reader used as a brute-force check."""

from __future__ import annotations


class Bad(ValueError):
    pass


def varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    for _ in range(10):
        if pos >= len(buf):
            raise Bad("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, pos
        shift += 7
    raise Bad("varint too long")


def fields(buf: bytes, pos: int = 0, end_group: int | None = None):
    """Yield (number, wire_type, value) until the end (or the closing group tag)."""
    while pos < len(buf):
        tag, pos = varint(buf, pos)
        number, wt = tag >> 3, tag & 7
        if number == 0:
            raise Bad("field number 0")
        if wt == 0:
            value, pos = varint(buf, pos)
        elif wt == 1:
            if pos + 8 > len(buf):
                raise Bad("truncated fixed64")
            value, pos = buf[pos:pos + 8], pos + 8
        elif wt == 2:
            n, pos = varint(buf, pos)
            if pos + n > len(buf):
                raise Bad("length past end")
            value, pos = buf[pos:pos + n], pos + n
        elif wt == 5:
            if pos + 4 > len(buf):
                raise Bad("truncated fixed32")
            value, pos = buf[pos:pos + 4], pos + 4
        elif wt == 3:
            inner = fields(buf, pos, end_group=number)
            for item in inner:
                if item[0] == "end":
                    pos = item[1]
                    break
            else:
                raise Bad("unclosed group")
            continue
        elif wt == 4:
            if end_group != number:
                raise Bad("unexpected end group")
            yield ("end", pos, None)
            return
        else:
            raise Bad("bad wire type")
        yield (number, wt, value)
    if end_group is not None:
        raise Bad("unclosed group")


def signed64(v: int) -> int:
    return v - (1 << 64) if v >> 63 else v


def signed32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >> 31 else v


def order(buf: bytes):
    """(type, state, created, amount, id, update) or None when invalid."""
    import struct

    if buf is None:
        return None
    out = {1: 0, 2: "", 3: 0, 4: 0.0, 5: "", 6: 0}
    try:
        for number, wt, value in fields(buf):
            if number in (1, 3, 6) and wt == 0:
                out[number] = value
            elif number in (2, 5) and wt == 2:
                out[number] = value.decode("utf-8")
            elif number == 4 and wt == 1:
                out[4] = struct.unpack("<d", value)[0]
    except (Bad, UnicodeDecodeError):
        return None
    name = {0: "ORDER", 1: "SELL", 2: "REFUND"}.get(signed32(out[1]), "UNRECOGNIZED")
    return (name, out[2], signed64(out[3]), out[4], out[5], signed64(out[6]))


def customer(buf: bytes, proto2: bool = True):
    """(first_name, last_name, country, age) or None when invalid."""
    if buf is None:
        return None
    seen = {}
    try:
        for number, wt, value in fields(buf):
            if number in (1, 2, 3) and wt == 2:
                seen[number] = value.decode("utf-8", "replace") if proto2 else value.decode("utf-8")
            elif number == 4 and wt == 0:
                seen[4] = signed32(value)
    except (Bad, UnicodeDecodeError):
        return None
    if proto2:
        if 1 not in seen or 2 not in seen:
            return None
        return (seen[1], seen[2], seen.get(3, ""), seen.get(4, 0))
    return (seen.get(1, ""), seen.get(2, ""), seen.get(3), seen.get(4, 0))
