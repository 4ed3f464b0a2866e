"""Bare Avro datum codec for customer records.

Spark's ``from_avro``/``to_avro`` need the spark-avro jar. Customer payloads
use one small record, so this module reads and writes it directly, one Arrow
batch at a time inside the executors.

Two schemas are in use for the record (first_name, last_name, country, age):

* ``writer``: last_name and country are unions [string, null]; the one
  producers write with.
* ``declared``: all four fields plain (three strings and an int).

Binary encoding: ints and longs are zig-zag varints; a string is a length
then UTF-8 bytes; a union is a branch index then the branch's value.
"""

from __future__ import annotations

import functools

from streamledger.functions.protobuf import CUSTOMER_STRUCT, binary_mapper, row_mapper


class AvroError(ValueError):
    """The bytes are not a datum of the expected schema."""


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result = 0
    shift = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise AvroError("datum ends early")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7
    raise AvroError("varint too long")


def read_int(buf: bytes, pos: int) -> tuple[int, int]:
    """Zig-zag int; at most five bytes and within 32 bits."""
    raw, pos = _read_varint(buf, pos, 5)
    if raw >> 32:
        raise AvroError("int beyond 32 bits")
    return (raw >> 1) ^ -(raw & 1), pos


def read_string(buf: bytes, pos: int) -> tuple[str, int]:
    """Length-prefixed UTF-8 text; bad sequences become U+FFFD."""
    length, pos = read_int(buf, pos)
    if length < 0:
        raise AvroError("negative length")
    end = pos + length
    if end > len(buf):
        raise AvroError("datum ends early")
    return buf[pos:end].decode("utf-8", "replace"), end


def read_optional_string(buf: bytes, pos: int) -> tuple[str | None, int]:
    """Union [string, null]: branch 0 is a string, branch 1 is null."""
    branch, pos = read_int(buf, pos)
    if branch == 0:
        return read_string(buf, pos)
    if branch == 1:
        return None, pos
    raise AvroError(f"union branch {branch} out of range")


def decode_customer(payload: bytes | None, nullable: bool = True) -> tuple:
    """(first_name, last_name, country, age, error) of one bare datum."""
    if payload is None:
        return (None,) * 4 + ("null payload",)
    try:
        first, pos = read_string(payload, 0)
        read_other = read_optional_string if nullable else read_string
        last, pos = read_other(payload, pos)
        country, pos = read_other(payload, pos)
        age, pos = read_int(payload, pos)
        if pos != len(payload):
            raise AvroError(f"{len(payload) - pos} bytes left over")
    except AvroError as exc:
        return (None,) * 4 + (str(exc),)
    return (first, last, country, age, None)


def decode_customer_declared(payload: bytes | None) -> tuple:
    return decode_customer(payload, nullable=False)


def _write_long(value: int, out: bytearray) -> None:
    n = ((value << 1) ^ (value >> 63)) & 0xFFFFFFFFFFFFFFFF
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)


def _write_string(text: str, out: bytearray) -> None:
    data = text.encode("utf-8")
    _write_long(len(data), out)
    out += data


def encode_customer(first_name, last_name, country, age) -> bytes:
    """Bare datum of the writer schema (nullable last name and country)."""
    out = bytearray()
    _write_string(first_name, out)
    for value in (last_name, country):
        if value is None:
            _write_long(1, out)
        else:
            _write_long(0, out)
            _write_string(value, out)
    _write_long(int(age), out)
    return bytes(out)


@functools.lru_cache(maxsize=None)
def customer_decoder():
    return binary_mapper(decode_customer, CUSTOMER_STRUCT)


@functools.lru_cache(maxsize=None)
def customer_declared_decoder():
    return binary_mapper(decode_customer_declared, CUSTOMER_STRUCT)


@functools.lru_cache(maxsize=None)
def customer_encoder():
    return row_mapper(encode_customer)
