"""Keyed one-way pseudonyms."""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LENGTH = 40  #: hex digits (160 bits), which fit where user ids do


def pseudonym(secret: bytes) -> Callable[[Column | str], Column]:
    """A column function that gives each text its pseudonym under ``secret``; null stays null.

    Equal texts, byte for byte, have equal pseudonyms and different ones don't. Without the
    secret they can be neither reversed nor found by trying out texts. It travels inside the
    function, not as a literal, so neither plans nor event logs show it.
    """

    def replace(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        names = [t if t is None else hmac.digest(secret, t.encode(), "sha256").hex()[:LENGTH] for t in coded.dictionary.to_pylist()]
        return pa.array(names, type=pa.string()).take(coded.indices)

    return F.arrow_udf(replace, "string")
