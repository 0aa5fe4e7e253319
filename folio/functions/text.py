"""Column expressions for text: lowercasing, tokenizing and ids taken from URLs.

Everything here is a built-in Spark expression, so tokenizing, exploding and
counting fuse into one whole-stage-codegen stage and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (L*), numbers (N*) or the underscore.
# Everything else separates tokens: spaces, punctuation, apostrophes, hyphens and
# combining marks.  Java's \w is ASCII-only and (?U)\w keeps combining marks, so
# the classes are spelled out.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# The same class anchored to the whole string, for "is this exactly one token".
SINGLE_TOKEN_PATTERN = r"^[\p{L}\p{N}_]+\z"

# Unicode white space as Java's \p{IsWhite_Space} defines it.
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def duckdb_lower(expr: str) -> str:
    """DuckDB SQL lowercasing ``expr`` by the Unicode full default mapping.

    DuckDB maps ``İ`` to ``i`` and a word-final ``Σ`` to ``σ``; the full mapping
    gives ``i`` plus U+0307 and ``ς``.  Used by the DuckDB statements that state
    what the queries return.
    """
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    final_sigma = f"regexp_replace({dotted}, '(\\p{{L}})Σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text: Column | str) -> Column:
    """Lowercase with the Unicode full default mapping (final sigma included).

    Spark's ``lower`` maps through ``java.lang.String.toLowerCase(Locale.ROOT)``,
    which applies the full default mapping: ``ΟΔΟΣ`` gives ``οδος`` and ``İ``
    gives ``i`` plus a combining dot.  No normalization or case folding happens.
    """
    return F.lower(_col(text))


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text``, lowercased first; NULL text gives NULL."""
    return F.regexp_extract_all(lower_text(text), F.lit(TOKEN_PATTERN), 0)


def has_token(text: Column | str) -> Column:
    """True when ``text`` contains at least one token (without building them)."""
    return lower_text(text).rlike(TOKEN_PATTERN)


def is_single_token(word: Column | str) -> Column:
    """True when ``word`` is already lowercase and is exactly one token of itself."""
    w = _col(word)
    return w.rlike(SINGLE_TOKEN_PATTERN) & (lower_text(w) == w)


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(
        _col(text), rf"^{WHITE_SPACE_PATTERN}+|{WHITE_SPACE_PATTERN}+$", ""
    )


def is_blank(text: Column | str) -> Column:
    """True for the empty string or a string made only of Unicode white space."""
    return _col(text).rlike(rf"^{WHITE_SPACE_PATTERN}*$")


def id_from_url(url: Column | str) -> Column:
    """The text after the last ``/`` of a URL, cut before its first ``.``.

    ``.../12/12-0.zip`` gives ``12-0``; a URL ending in ``/`` gives the empty
    string.  Ids stay strings: ``007`` and ``7`` are different books.
    """
    return F.substring_index(F.substring_index(_col(url), "/", -1), ".", 1)


def query_param_int(url: Column | str, name: str) -> Column:
    """Integer value of one query parameter of a URL, NULL when absent or not a number."""
    raw = F.regexp_extract(_col(url), rf"[?&]{name}=([0-9]+)(?:&|#|$)", 1)
    return F.when(raw == "", F.lit(None).cast("long")).otherwise(raw.cast("long"))
