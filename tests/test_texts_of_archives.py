"""Encodings told apart, and books without the frames around them."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections import defaultdict

import pytest
from conftest import rows

from folio.functions.encodings import declared_wrongly, decode_text
from folio.operators import encoded, frames
from folio.plans import queries as q
from folio.sources.tables import ENCODED_ARCHIVES_SCHEMA, BOOK_TEXTS_SCHEMA, read_book_texts, table_path

# Made-up prose: each text once in every encoding that can hold it.
FRENCH = "Les cafés étaient fermés à Noël ; « où est-il ? » — À l'été prochain, dit-elle. " * 3
GREEK = "Ο ψαράς είδε το καΐκι στη θάλασσα, και ΕΙΠΕ: πού πήγε η βάρκα; " * 3
CHINESE = "老人在河边看见了一条船，他说：“它去哪儿了？”天黑以后，船又回来了。\n" * 3


@pytest.mark.parametrize(("text", "encoding", "name"), [
    (FRENCH, "windows-1252", None), (GREEK, "windows-1253", None), (CHINESE, "gb18030", None), (FRENCH, "utf-8", None), (GREEK, "utf-8-sig", "utf-8"),
    (CHINESE, "utf-16", None), (FRENCH, "utf-16-le", "utf-16"), (GREEK, "utf-16-be", "utf-16"), ("cafés", "windows-1252", None), ("", "utf-8", None),
    ("one — two", "windows-1253", "windows-1252"),
])
def test_encodings_are_told_apart(text, encoding, name):
    assert decode_text(text.encode(encoding)) == (name or encoding, text)


def test_declared_encodings_are_checked_by_what_they_give():
    data = "cafés".encode("windows-1252")
    assert declared_wrongly(data, " ISO-8859-1", "cafés") is False
    assert declared_wrongly(data, "utf-8", "cafés") and declared_wrongly(data, "no-such", "cafés")
    assert declared_wrongly(data, None, "cafés") is None


def packed(entries) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return bytearray(out.getvalue())


def test_archives_report_encodings_and_faults(spark):
    good = packed([("a/", b""), ("a/x.TXT", FRENCH.encode("windows-1252")), ("p.jpg", b"\xff\xd8"), ("y.txt", b"")])
    data = [(1, "u1", None, 200, None, "utf-8", len(good), good), (2, "u2", None, 200, None, None, len(good), good[:50]),
            (3, "u3", None, 200, None, None, None, None), (4, "u4", None, 404, None, None, 5, None)]
    out = encoded.extract_encoded_archives(spark.createDataFrame(data, ENCODED_ARCHIVES_SCHEMA))
    assert sorted(rows(out["texts"])) == [(1, 1, "a/x.TXT", "windows-1252", FRENCH), (1, 3, "y.txt", "utf-8", "")]
    assert sorted(rows(out["quarantine"])) == [(2, "u2", True), (3, "u3", False)]
    assert rows(out["wrong_charsets"]) == [(1, 1, "a/x.TXT", "utf-8", "windows-1252")]


def stripped_directly(corpus):
    around = frames.AROUND
    books, place = defaultdict(set), defaultdict(list)
    for r in corpus:
        lines = (r["content"] or "").split("\n")
        for i, line in enumerate(x.strip(around) for x in lines):
            books[line].add(r["book_id"])
            place[line].append(2 * i < len(lines))
    enough = max(2, -(-len({r["book_id"] for r in corpus}) // 10))
    kinds = {x: 2 * sum(place[x]) > len(place[x]) for x, b in books.items() if len(b) >= enough and len(re.findall(r"[^\W]+", x)) >= 4}
    for r in corpus:
        if r["content"] is None:
            yield r["book_id"], r["book_url"], None
            continue
        lines = r["content"].split("\n")
        known = [kinds.get(x.strip(around)) for x in lines]
        end = known.index(False) if False in known else len(lines)
        begin = max([i + 1 for i in range(end) if known[i]], default=0)
        yield r["book_id"], r["book_url"], "\n".join(lines[begin:end])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_book_frames_match_a_direct_pass(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    folder = folder if os.path.isdir(folder) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    corpus = read_book_texts(spark, table_path(folder, "book_texts")).collect()
    key = lambda r: tuple(x or "" for x in r)
    got = sorted(rows(q.book_texts_without_frames(spark, folder)), key=key)
    assert got == sorted(stripped_directly(corpus), key=key)
    assert sum(len(r["content"] or "") for r in corpus) > sum(len(r[2] or "") for r in got)


def test_a_planted_frame_goes_and_no_line_of_the_book_does(spark):
    header, licence = "\ufeff  This text is free for all \r", "End of this free text. Licence follows"
    bodies = [f"Chapter {i}\n\n{'A line that only this book has ' + str(i)}\n7" for i in range(30)]
    data = [(str(i), None, f"{header}\nTitle {i}\n{header.strip()}\n{b}\n{licence}\nPlease read the terms" if i % 5 else b) for i, b in enumerate(bodies)]
    corpus = spark.createDataFrame([*data, ("x", None, None), ("y", None, "")], BOOK_TEXTS_SCHEMA)
    lines = frames.frame_lines(corpus)
    assert sorted(rows(lines, "books", "opening")) == [(24, False), (24, False), (24, True)]
    got = {r["book_id"]: r["content"] for r in frames.strip_book_frames(corpus, lines).collect()}
    assert got == {**{str(i): b for i, b in enumerate(bodies)}, "x": None, "y": ""}
