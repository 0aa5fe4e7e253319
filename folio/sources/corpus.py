"""Adapters that turn any table with an id and a text column into a corpus.

A corpus is ``(book_id STRING, book_url STRING, content STRING)``, the shape the
indexer consumes.  Ids are cast to strings so that ``007`` and ``7`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_corpus(
    df: DataFrame,
    id_col: str,
    text_col: str,
    url_col: str | None = None,
) -> DataFrame:
    """Select a table's id and text columns as a corpus.

    Integral ids are written as decimal strings.  Every row is kept: rows
    sharing an id add up when indexed, and NULL text adds nothing.
    """
    url = F.col(url_col).cast("string") if url_col else F.lit(None).cast("string")
    return df.select(
        F.col(id_col).cast("string").alias("book_id"),
        url.alias("book_url"),
        F.col(text_col).cast("string").alias("content"),
    )
