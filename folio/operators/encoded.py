"""Texts of archives that are not written in UTF-8."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import archive as zip_helpers
from folio.functions import encodings, ship_with_tasks
from folio.sources.store import work_root

ship_with_tasks(sys.modules[__name__], encodings, zip_helpers)

_FIELDS = [("fetch_id", pa.int64()), ("member_pos", pa.int32()), ("member_name", pa.string()), ("encoding", pa.string()),
           ("content", pa.large_string()), ("declared_wrongly", pa.bool_())]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text entry; one without a position for an unreadable archive."""
    for batch in batches:
        for fetch_id, body, charset in zip(*(batch.column(c) for c in ("fetch_id", "body", "charset")), strict=True):
            key, rows = fetch_id.as_py(), []
            try:
                for pos, entry in enumerate(zip_helpers.read_entries(body.as_py())):
                    if entry.name.lower().endswith(".txt"):
                        name, text = encodings.decode_text(entry.data)
                        wrong = encodings.declared_wrongly(entry.data, charset.as_py(), text)
                        rows.append((key, pos, entry.name, name, text, wrong))
            except zip_helpers.Unreadable:
                rows = [(key, None, None, None, None, None)]
            if rows:
                columns = [pa.array(c, t) for c, (_, t) in zip(zip(*rows, strict=True), _FIELDS, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[n for n, _ in _FIELDS])


def extract_encoded_archives(archives: DataFrame) -> dict[str, DataFrame]:
    """Every text entry of the downloaded archives, read in the encoding it was written in.

    ``archives`` holds ``fetch_id``, ``status``, ``charset`` (what the mirror declared),
    ``content_length`` and ``body``.  Returns ``texts`` (``fetch_id, member_pos,
    member_name, encoding, content``), ``quarantine`` (archives of status 200 that
    cannot be read, and whether their body is shorter than declared) and
    ``wrong_charsets`` (texts that the declared encoding would have garbled).  Archives
    are unpacked once; their texts lie in the shared work folder.
    """
    spark = archives.sparkSession
    arrived = archives.where("status = 200")
    folder = work_root(spark, "encoded-texts")
    kinds = "fetch_id long, member_pos int, member_name string, encoding string, content string, declared_wrongly boolean"
    arrived.select("fetch_id", "body", "charset").mapInArrow(_decode, kinds).write.parquet(folder)
    found = spark.read.parquet(folder)
    cut_off = F.coalesce(F.octet_length("body") < F.col("content_length"), F.lit(False)).alias("cut_off")
    unreadable = found.where("member_pos IS NULL").select("fetch_id")
    return {
        "texts": found.where("member_pos IS NOT NULL").drop("declared_wrongly"),
        "quarantine": arrived.select("fetch_id", "url", cut_off).join(unreadable, "fetch_id"),
        "wrong_charsets": found.where("declared_wrongly").join(arrived.select("fetch_id", "charset"), "fetch_id").select(
            "fetch_id", "member_pos", "member_name", "charset", "encoding"
        ),
    }
