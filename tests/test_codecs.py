"""Payload codecs against fixed wire bytes and exact round trips (no Spark)."""

from __future__ import annotations

import hypothesis.strategies as st
from hypothesis import given, settings

from streamledger.functions import avro


def h(text: str) -> bytes:
    return bytes.fromhex(text)


def test_avro_fixed_bytes():
    assert avro.decode_customer(h("04416c0004426f000e556b7261696e6526")) == (
        "Al", "Bo", "Ukraine", 19, None)
    assert avro.decode_customer(h("04416c0004426f0226")) == ("Al", "Bo", None, 19, None)
    assert avro.decode_customer_declared(h("04416c04426f0e556b7261696e6526")) == (
        "Al", "Bo", "Ukraine", 19, None)
    # Written with unions, read as declared: bytes are left over, so it is rejected.
    assert avro.decode_customer_declared(h("04416c0004426f000e556b7261696e6526"))[4]


def test_avro_errors():
    assert avro.decode_customer(None)[4]
    assert avro.decode_customer(b"")[4]
    assert avro.decode_customer(h("04416c0004426f000e556b7261696e652600"))[4]  # trailing byte
    assert avro.decode_customer(h("01"))[4]  # negative length
    assert avro.decode_customer(h("04416c04"))[4]  # branch 2
    assert avro.decode_customer(h("04416c0004426f02ffffffff7f"))[4]  # int beyond 32 bits
    assert avro.decode_customer(h("04416c0004426f0e556b"))[4]  # ends early
    assert avro.encode_customer("Al", "Bo", None, 19) == h("04416c0004426f0226")


names = st.text(max_size=12)


@settings(max_examples=200, deadline=None)
@given(names, st.one_of(st.none(), names), st.one_of(st.none(), names),
       st.integers(-(2**31), 2**31 - 1))
def test_avro_round_trip(first, last, country, age):
    data = avro.encode_customer(first, last, country, age)
    assert avro.decode_customer(data) == (first, last, country, age, None)
