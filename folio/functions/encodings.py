"""Telling the encoding of a text from its bytes.

Well-formed UTF-8 and byte-order marks speak for themselves, and only UTF-16 has NUL
bytes in text.  The other encodings can each read almost any bytes, but only the right
one gives plausible letters: accents between Latin letters, Greek words without Latin
letters in them, ideographs that stand apart from both.  The encoding under which most
of the characters beyond ASCII are plausible wins.
"""

from __future__ import annotations

import codecs
import re

#: Encodings without a mark of their own, each with the characters it makes plausible.
_MARKS = "–—‘’“”„…•«»·°§©®£€½"
_ACCENTED, _CAPITALS = "ßà-öø-ÿœšžƒ", "À-ÖØ-ÞŒŠŽŸ"
PLAUSIBLE = {
    "windows-1252": re.compile(
        f"(?<=[A-Za-z])[{_ACCENTED}]+|(?<![{_ACCENTED}])[{_CAPITALS}]*[{_ACCENTED}]*(?=[A-Za-z])|(?<=[A-Z])[{_CAPITALS}]+"
        f"|(?<![^\\s(])[àáéèíóúöÀÁÉÈÍÓÚÖ](?![^\\s,.;:!?)])|[{_MARKS}]"
    ),
    "windows-1253": re.compile(f"(?<![A-Za-zΆ-ώ])[Ά-Ϋ]*[ά-ώΐΰ]+(?![A-Za-zΆ-ώ])|(?<![A-Za-zΆ-ώ])[Ά-Ϋ]+(?![A-Za-zΆ-ώ])|[{_MARKS}]"),
    "gb18030": re.compile("(?<![A-Za-z])[一-鿿\u3000-\u303f\uff00-\uffef—…“”‘’·]+(?![A-Za-z])"),
}


def _share(text: str, plausible: re.Pattern) -> float:
    beyond = len(text) - len(text.encode("ascii", "ignore"))
    return sum(map(len, plausible.findall(text))) / beyond if beyond else 1.0


def decode_text(data: bytes) -> tuple[str, str]:
    """``(encoding, text)`` of ``data``, without a leading byte-order mark.

    The encoding is ``utf-8``, ``utf-16`` (either byte order), ``windows-1252``,
    ``windows-1253`` or ``gb18030``; of those that give the same text, the first.
    Bytes that fit none are read as windows-1252, and what that leaves undefined is
    dropped.
    """
    if data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16", data.decode("utf-16", "ignore")
    if b"\0" in data:
        # The zero halves of ASCII characters come second in little-endian text.
        kind = "utf-16-le" if data[1::2].count(0) >= data[::2].count(0) else "utf-16-be"
        return "utf-16", data.decode(kind, "ignore")
    try:
        return "utf-8", data.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        pass
    best = (-1.0, "windows-1252", None)
    for name, plausible in PLAUSIBLE.items():
        try:
            text = data.decode(name)
        except UnicodeDecodeError:
            continue
        if (share := _share(text, plausible)) > best[0]:
            best = (share, name, text)
    return best[1], data.decode("windows-1252", "ignore") if best[2] is None else best[2]


def declared_wrongly(data: bytes, charset: str | None, text: str) -> bool | None:
    """Whether reading ``data`` as declared gives another text; None if nothing is declared."""
    if not charset or not charset.strip():
        return None
    try:
        return data.decode(charset.strip()).removeprefix("\ufeff") != text
    except (LookupError, UnicodeDecodeError):
        return True
