"""Book texts without the header and licence that their archive wraps around them.

The lines of such a frame stand in a large part of all books, those of a book in few.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import ship_with_tasks
from folio.functions.text import TOKEN_PATTERN, lower_text

ship_with_tasks(sys.modules[__name__])

# What is ignored around a line: Unicode white space and byte-order marks.
AROUND = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]))
# A line with fewer tokens, such as a page number, is never part of a frame.
LEAST_TOKENS = 4
# A frame line stands in at least one of so many books, and in two.
SHARE = 10


_WORDY = f"(?:{TOKEN_PATTERN}{TOKEN_PATTERN.replace('[', '[^', 1)}){{{LEAST_TOKENS - 1}}}{TOKEN_PATTERN[:-1]}"


def frame_lines(corpus: DataFrame) -> DataFrame:
    """Lines that a tenth of all books share: ``(line, books, opening)``.

    ``opening`` says that most occurrences lie in the first half of their text; the
    others close a frame.  Repeated rows count towards the place of a line, not
    towards its number of books.
    """
    cut = corpus.select("book_id", F.split("content", "\n").alias("lines")).withColumn("n", F.size("lines"))
    each = cut.select("book_id", "n", F.posexplode("lines").alias("i", "raw")).select(
        "book_id", F.btrim("raw", F.lit(AROUND)).alias("line"), (2 * F.col("i") < F.col("n")).cast("int").alias("early")
    )
    per_book = each.where(lower_text("line").rlike(_WORDY)).groupBy("line", "book_id").agg(
        F.sum("early").alias("early"), F.count(F.lit(1)).alias("times")
    )
    per_line = per_book.groupBy("line").agg(
        F.count("book_id").alias("books"), (2 * F.sum("early") > F.sum("times")).alias("opening")
    )
    all_books = corpus.agg(F.count_distinct("book_id")).scalar()
    return per_line.where((F.col("books") >= 2) & (F.col("books") * SHARE >= all_books))


def strip_book_frames(corpus: DataFrame, frames: DataFrame) -> DataFrame:
    """Every corpus row with only the lines between its frame's header and licence.

    The text ends before the first closing line and begins after the last opening line
    before that.  A text without frame lines stays as it is, and so does NULL.

    The frame's lines are sent to all tasks, so no text is moved.  Each of them stands in
    a tenth of all books, so there are at most ten times as many as an average book has
    lines, however many books there are.
    """
    known = corpus.sparkSession.sparkContext.broadcast({r["line"]: r["opening"] for r in frames.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else _between(t, known.value) for t in batch.column("content").to_pylist()]
            at = batch.schema.get_field_index("content")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return corpus.mapInArrow(run, corpus.schema)


def _between(text: str, known: dict[str, bool]) -> str:
    lines = text.split("\n")
    kinds = [known.get(line.strip(AROUND)) for line in lines]
    end = kinds.index(False) if False in kinds else len(lines)
    begin = max((i + 1 for i, kind in enumerate(kinds[:end]) if kind), default=0)
    return "\n".join(lines[begin:end])
