"""Column expressions used by the jobs. All run inside the JVM (codegen).

Each mirrors one rule of the message formats exactly; the comments say where
a plain Spark builtin would give different rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z:
# the instants an ISO-8601 text with a four-digit year can express.
MIN_ISO_MILLIS = -62135596800000
MAX_ISO_MILLIS = 253402300799999

# Strict standard base64: groups of four, an optional last group of two or
# three characters, '=' padding optional but complete when present.
STRICT_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"

# A 32- or 64-bit integer as text: optional sign, ASCII digits only.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def attr(attributes: Column | str, key: str) -> Column:
    """Value of one attribute; null when the key is absent or the map is null."""
    m = F.col(attributes) if isinstance(attributes, str) else attributes
    return F.try_element_at(m, F.lit(key))


def parse_int32(text: Column) -> Column:
    """Integer parse of a string: optional + or -, ASCII digits, 32-bit range.

    Null for anything else. Spark's cast would trim spaces and accept
    decimals; this does neither.
    """
    ok = text.rlike(INTEGER_TEXT)
    # Decimal(38,0) holds any digit string up to 38 digits; longer ones overflow.
    wide = F.when(ok, text.try_cast("decimal(38,0)"))
    return F.when(
        wide.between(F.lit(INT32_MIN), F.lit(INT32_MAX)), wide.cast("int")
    )


def parse_int64(text: Column) -> Column:
    """Long parse of a string: optional + or -, ASCII digits, 64-bit range."""
    ok = text.rlike(INTEGER_TEXT)
    return F.when(ok, text.try_cast("bigint"))


def fold_case(text: Column) -> Column:
    """Per-character case folding that matches Java's equalsIgnoreCase.

    Letters fold through upper then lower case, so letters that share an
    upper case compare equal (long s and s, micro sign and mu, dotless i and
    i). Dotted capital I is mapped to I between the two steps: lower-casing
    it as a string would add a combining dot. The translate also keeps
    Catalyst from rewriting lower(upper(x)) to lower(x), which would skip
    the upper-case step.
    """
    return F.lower(F.translate(F.upper(text), "İ", "I"))


def equals_ignore_case(text: Column, value: str) -> Column:
    """True when ``text`` equals ``value`` ignoring case, per character.

    No trimming and no Unicode normalisation; null text is false.
    """
    target = fold_case(F.lit(value))
    same = (F.char_length(text) == F.lit(len(value))) & (fold_case(text) == target)
    return F.coalesce(same, F.lit(False))


def base64_line(data: Column) -> Column:
    """Standard padded base64 of bytes on a single line (no CRLF wrapping)."""
    return F.translate(F.base64(data), "\r\n", "")


def strict_base64_decode(text: Column) -> Column:
    """Decode strict standard base64; null when the text is not valid.

    The empty string decodes to zero bytes. Spark's decoders skip or allow
    characters Java refuses (spaces), so the text is checked first.
    """
    return F.when(
        text.rlike(STRICT_BASE64), F.try_to_binary(text, F.lit("base64"))
    )


def iso_millis(millis: Column) -> Column:
    """Epoch milliseconds as ISO-8601 UTC text with three decimals.

    Null outside years 1..9999. Needs the session time zone set to UTC.
    """
    in_range = millis.between(F.lit(MIN_ISO_MILLIS), F.lit(MAX_ISO_MILLIS))
    return F.when(
        in_range,
        F.date_format(F.timestamp_millis(millis), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
    )


def launch_date(as_of: Column) -> Column:
    """Run date label, MM/dd/yyyy in UTC."""
    return F.date_format(as_of, "MM/dd/yyyy")


def launch_hour(as_of: Column) -> Column:
    """Run hour label, HH:00 in UTC."""
    return F.date_format(as_of, "HH:00")


def utf8_lossy(data: Column) -> Column:
    """Bytes as UTF-8 text, each maximal invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def new_message_id() -> Column:
    """A fresh message id: 'messageId ' and a random UUID."""
    return F.concat(F.lit("messageId "), F.expr("uuid()"))


def request_message_id(request_id: Column) -> Column:
    """The message id of a request: the same each time the request is published."""
    digest = F.md5(F.encode(request_id.cast("string"), "UTF-8"))
    uuid = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.concat(F.lit("messageId "), uuid)


def order_type_name(number: Column) -> Column:
    """Order type number to its name; unknown numbers are UNRECOGNIZED."""
    return (
        F.when(number == 0, "ORDER")
        .when(number == 1, "SELL")
        .when(number == 2, "REFUND")
        .otherwise("UNRECOGNIZED")
    )


def order_type_number(name: Column) -> Column:
    """Order type name to its wire number; null for any other text."""
    return (
        F.when(name == "ORDER", 0)
        .when(name == "SELL", 1)
        .when(name == "REFUND", 2)
    )


def hour_window_start(ts: Column, seconds: int = 3600) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``.

    Works on microseconds, so it does not depend on the session time zone.
    """
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def hour_window_end(ts: Column, seconds: int = 3600) -> Column:
    """End (exclusive) of the window of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / step) + 1) * step)


def route_name(route: Column) -> Column:
    """API route with one leading '/' removed."""
    return F.when(route.startswith("/"), F.substring(route, 2, 1 << 30)).otherwise(
        route
    )
