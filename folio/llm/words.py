"""Words of UTF-8 texts, cut at ASCII bytes so that no decoding is needed."""

from __future__ import annotations

import pyarrow as pa

_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space; none for NULL."""
    return text.split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_PLAIN).split() if text else []


def utf8_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    return batch.column(name).cast(pa.large_binary()).to_pylist()
