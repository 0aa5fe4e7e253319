"""folio: a Spark-native word index and search engine for book archives.

Subpackages: ``functions`` (column expressions and per-row helpers),
``sources`` (readers, stored tables, fetching), ``operators`` (index, search,
links, archives, reports, similarity, sketches, learning), ``plans`` (ingest
jobs and named jobs over a folder of tables) and ``streaming``.
"""

__version__ = "0.1.0"
