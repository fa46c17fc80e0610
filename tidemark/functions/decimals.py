"""Decimals sent by capture services as base64 of their unscaled value.

A DECIMAL(p, s) column may arrive in JSON as the base64 text of the
big-endian two's-complement bytes of its unscaled integer.  ``from_json``
cannot read that form (it yields NULL), so the value is rebuilt with built-in
expressions: bytes to hex, hex to a signed 64-bit integer, sign extension from
the byte width, then scaling in decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_unscaled_decimal(text: Column, precision: int, scale: int) -> Column:
    """DECIMAL(precision, scale) from base64 of a two's-complement unscaled value.

    Up to eight bytes are supported, which covers every precision up to 18.
    NULL text gives NULL; text that is not base64, is empty or holds more
    than eight bytes gives NULL, as does a value outside the precision.
    """
    raw = F.unbase64(text)
    width = F.octet_length(raw)
    # conv(..., -10) reads the hex digits as a signed 64-bit integer.
    unsigned = F.conv(F.hex(raw), 16, -10).cast("bigint")
    shift = F.lit(64) - width * 8
    signed = F.call_function("shiftright", F.call_function("shiftleft", unsigned, shift), shift)
    scaled = signed.cast("decimal(20,0)") / F.lit(10**scale).cast("decimal(20,0)")
    value = scaled.try_cast(f"decimal({precision},{scale})")
    ok = text.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & width.between(1, 8)
    return F.when(ok, value)
