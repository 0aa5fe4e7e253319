"""Reading ZIP archives held in a binary column.

Spark has no ZIP reader, so archives are expanded by this helper inside
``mapInArrow`` tasks, one archive at a time, with the standard ``zipfile``
module.  An archive is readable when its central directory opens and every
entry decompresses with a matching checksum; a ZIP without entries is readable.

Entry texts are decoded as UTF-8 with every ill-formed byte sequence deleted
(nothing substituted), so a validly encoded byte-order mark or U+FFFD stays.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from dataclasses import dataclass


@dataclass(frozen=True)
class Entry:
    name: str
    is_dir: bool
    size: int
    data: bytes


class Unreadable(Exception):
    """The bytes are not a readable ZIP archive."""


def read_entries(body: bytes | None) -> list[Entry]:
    """Every entry of the archive in ``body``, in the archive's entry order.

    Names are decoded as ``zipfile`` does: UTF-8 when the entry's UTF-8 flag is
    set, else code page 437.  Raises :class:`Unreadable` for a NULL body, a
    body that is not a ZIP archive, or an entry that fails to decompress.
    """
    if body is None:
        raise Unreadable("no body")
    try:
        with zipfile.ZipFile(io.BytesIO(bytes(body))) as archive:
            return [
                Entry(
                    name=info.filename,
                    is_dir=info.filename.endswith("/"),
                    size=info.file_size,
                    data=archive.read(info),
                )
                for info in archive.infolist()
            ]
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError,
            NotImplementedError, RuntimeError, zlib.error, lzma.LZMAError, struct.error) as exc:
        raise Unreadable(str(exc)) from exc


def decode_lossy(data: bytes) -> str:
    """UTF-8 decode that deletes every ill-formed byte sequence."""
    return data.decode("utf-8", errors="ignore")


def dropped_bytes(data: bytes, text: str) -> int:
    """Bytes that lossy decoding deleted: input length minus re-encoded length."""
    return len(data) - len(text.encode("utf-8"))


def archive_text(entries: list[Entry]) -> str:
    """The decoded texts of all entries, directories included, joined by newlines."""
    return "\n".join(decode_lossy(e.data) for e in entries)
