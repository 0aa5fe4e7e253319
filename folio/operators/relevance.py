"""Searches over several words: by relevance, and as phrases.

Both answer every logged search at once.  Searches meet the index or the corpus on
their words or word pairs, never search by book, and each answer is cut to its first
``k`` books before its rows gather.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import duckdb_lower, tokens
from folio.operators.search import _check_k, rank_within

# The usual constants of BM25: how soon repeats of a word stop counting, and how
# much a long book is held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# Blocks of postings for each doubling of a word's count.
LEVELS = 4

BOOK_KEYWORDS_SQL = """
WITH n AS (SELECT word, count(DISTINCT book_id) AS n FROM word_counts GROUP BY word),
s AS (SELECT book_id, word, round(count * ln((SELECT count(DISTINCT book_id) FROM word_counts) / n), 6) AS score
      FROM word_counts JOIN n USING (word))
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS INT) AS rank, word, score
FROM s WHERE score <> 0 QUALIFY rank <= 10
"""

_WORDS = r"regexp_extract_all({}, '[\p{{L}}\p{{N}}_]+')"

RELEVANT_BOOKS_SQL = f"""
WITH q AS (
  SELECT DISTINCT list_sort(list_distinct({_WORDS.format(duckdb_lower("word"))})) AS terms
  FROM search_requests WHERE kind = 'word' AND word IS NOT NULL),
asked AS (SELECT array_to_string(terms, ' ') AS query, unnest(terms) AS word FROM q),
size AS (SELECT book_id, sum(count) AS l FROM word_counts GROUP BY book_id),
total AS (SELECT count(*) AS books, avg(l) AS a FROM size),
used AS (SELECT word, count(*) AS n FROM word_counts GROUP BY word),
scored AS (
  SELECT query, book_id, round(sum(ln(1 + (books - n + 0.5) / (n + 0.5))
         * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM asked JOIN used USING (word) JOIN word_counts USING (word) JOIN size USING (book_id), total
  GROUP BY query, book_id)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, book_id) AS INT)
         AS rank, book_id, score
FROM scored QUALIFY rank <= 10
"""

PHRASE_ANSWERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {_WORDS.format(duckdb_lower("word"))} AS terms
  FROM search_requests WHERE kind = 'word' AND word IS NOT NULL),
t AS (SELECT book_id, {_WORDS.format(duckdb_lower("content"))} AS words FROM book_texts),
joined AS (SELECT book_id, words, ' ' || array_to_string(words, ' ') || ' ' AS line FROM t),
found AS (
  SELECT array_to_string(terms, ' ') AS phrase, book_id,
         len(list_filter(range(1, len(words) - len(terms) + 2),
                         lambda i: words[i:i + len(terms) - 1] = terms)) AS places
  FROM p JOIN joined ON contains(line, ' ' || array_to_string(terms, ' ') || ' ')
  WHERE len(terms) >= 2),
counted AS (SELECT phrase, book_id, sum(places)::BIGINT AS count FROM found GROUP BY ALL)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY count DESC, book_id) AS INT)
         AS rank, book_id, count
FROM counted QUALIFY rank <= 10
"""


def _word_searches(requests: DataFrame) -> DataFrame:
    asked = requests.where((F.col("kind") == "word") & F.col("word").isNotNull())
    return asked.select(tokens("word").alias("terms"))


def _searches_by_word(requests: DataFrame) -> DataFrame:
    """``(query, word)``: every word of every different search."""
    return (
        _word_searches(requests)
        .select(F.array_sort(F.array_distinct("terms")).alias("terms"))
        .where(F.size("terms") > 0)
        .distinct()
        .select(F.array_join("terms", " ").alias("query"), F.explode("terms").alias("word"))
    )


def search_by_relevance(requests: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant books (BM25) of every logged word search.

    A search is its distinct words in order, so case, word order and repeated words
    make no difference.  A book matches with any of them; rare words weigh more, and
    long books gain nothing from their length.  Returns ``(query, rank, book_id,
    score)``, scores rounded to six decimals and ties going to the smaller id.
    """
    k = _check_k(k)
    searches = _searches_by_word(requests)
    sizes = index.groupBy("book_id").agg(F.sum("count").alias("size"))
    corpus = sizes.agg(F.struct(F.count(F.lit(1)).alias("books"), F.avg("size").alias("mean"))).scalar()
    used = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (corpus.getField("books") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / corpus.getField("mean"))
    gain = F.col("count") * (SATURATION + 1) / (F.col("count") + held_back)
    scored = (
        index.join(searches.join(used, "word"), "word")
        .join(sizes, "book_id")
        .groupBy("query", "book_id")
        .agg(F.round(F.sum(rarity * gain), 6).alias("score"))
    )
    ranked = rank_within(scored, "query", [F.desc("score"), F.asc("book_id")], k)
    return ranked.select("query", "rank", "book_id", "score")


def write_posting_blocks(index: DataFrame, root: str) -> None:
    """Store the index for relevance searches that read only what can matter.

    A posting is a book that uses a word, with the relevance this gives it.  Postings of
    a word are kept in blocks of nearly equal relevance, in a folder for each ``level``;
    higher levels hold more relevant ones.  A small table says how many postings a block
    has, and the least and most relevance among them.
    """
    spark = index.sparkSession
    sizes = index.groupBy("book_id").agg(F.sum("count").alias("size"))
    corpus = sizes.agg(F.struct(F.count(F.lit(1)).alias("books"), F.avg("size").alias("mean"))).scalar()
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / corpus.getField("mean"))
    gain = F.col("count") * (SATURATION + 1) / (F.col("count") + held_back)
    level = F.floor(LEVELS * F.log2(1 + F.col("count") / held_back)).cast("int")  # grows with gain
    postings = index.join(sizes, "book_id").select("word", "book_id", gain.alias("gain"), level.alias("level"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        postings.repartitionByRange(parts, "level", "word", "book_id")
        .sortWithinPartitions("level", "word").write.partitionBy("level").parquet(f"{root}/postings")
    )
    blocks = spark.read.parquet(f"{root}/postings").groupBy("word", "level").agg(
        F.count(F.lit(1)).alias("n"), F.min("gain").alias("least"), F.max("gain").alias("most")
    )
    total = blocks.groupBy("word").agg(F.sum("n").alias("used"))
    rarity = F.log(1 + (corpus.getField("books") - F.col("used") + 0.5) / (F.col("used") + 0.5))
    blocks.join(total, "word").select("word", "level", "n", "least", "most", rarity.alias("rarity")).write.parquet(f"{root}/blocks")


def blocks_that_matter(searches: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``(query, word, level, rarity)`` of the blocks that can hold one of the first ``k`` books.

    If a word of a search has ``k`` postings of some level or above, the ``k`` best books
    score at least that much.  A block is needed only if its best relevance, together
    with the best that the search's other words give to any book, reaches this.  A search
    of one word skips most; the more its words can add, the fewer blocks are ruled out.
    """
    better = Window.partitionBy("word").orderBy(F.desc("level"))
    ranked = blocks.withColumn("sure", F.when(F.sum("n").over(better) >= k, F.col("least") * F.col("rarity")))
    ranked = ranked.withColumn("most", F.col("most") * F.col("rarity"))
    words = searches.join(ranked.groupBy("word").agg(F.max("sure").alias("sure"), F.max("most").alias("most")), "word")
    reach = words.groupBy("query").agg(F.max("sure").alias("wanted"), F.sum("most").alias("all"))
    each = words.select("query", "word", F.col("most").alias("own")).join(reach, "query").join(ranked.select("word", "level", "rarity", "most"), "word")
    enough = F.col("most") + F.col("all") - F.col("own") >= F.coalesce("wanted", F.lit(0.0)) - 0.00001  # scores are rounded
    return each.where(enough).select("query", "word", "level", "rarity")


def search_posting_blocks(requests: DataFrame, root: str, k: int = 10) -> DataFrame:
    """The rows of ``search_by_relevance``, from the stored blocks that can matter.

    All postings of a book among the first ``k`` lie in such blocks, so its score is
    complete; books that miss some could not have come so far.
    """
    spark = requests.sparkSession
    k = _check_k(k)
    needed = blocks_that_matter(_searches_by_word(requests), spark.read.parquet(f"{root}/blocks"), k)
    postings = spark.read.parquet(f"{root}/postings")
    scored = postings.join(needed, ["level", "word"]).groupBy("query", "book_id").agg(
        F.round(F.sum(F.col("rarity") * F.col("gain")), 6).alias("score")
    )
    return rank_within(scored, "query", [F.desc("score"), F.asc("book_id")], k).select("query", "rank", "book_id", "score")


def answer_phrase_searches(requests: DataFrame, corpus: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books that contain each logged phrase most often.

    A phrase is a word search of two or more tokens; it occurs where its tokens follow
    one another in one corpus row, whatever stands between them.  Phrases and texts
    meet on pairs of neighbouring tokens, which no book or single common word
    dominates; a place counts when every pair of the phrase is found at its distance.
    Returns ``(phrase, rank, book_id, count)``.
    """
    k = _check_k(k)

    def pairs(words):
        following = F.slice(words, F.lit(2), F.size(words))
        return F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))

    phrases = (
        _word_searches(requests)
        .where(F.size("terms") >= 2)
        .distinct()
        .select(
            F.array_join("terms", " ").alias("phrase"),
            (F.size("terms") - 1).alias("needed"),
            F.posexplode(pairs(F.col("terms"))).alias("offset", "pair"),
        )
        .where(F.col("pair").isNotNull())
    )
    places = (
        corpus.select("book_id", F.monotonically_increasing_id().alias("row"), tokens("content").alias("words"))
        .select("book_id", "row", F.posexplode(pairs(F.col("words"))).alias("pos", "pair"))
        .where(F.col("pair").isNotNull())
    )
    counted = (
        places.join(phrases, "pair")
        .groupBy("phrase", "needed", "book_id", "row", (F.col("pos") - F.col("offset")).alias("start"))
        .agg(F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == F.col("needed"))
        .groupBy("phrase", "book_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = rank_within(counted, "phrase", [F.desc("count"), F.asc("book_id")], k)
    return ranked.select("phrase", "rank", "book_id", "count")


def book_keywords(index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that characterise each book: ``(book_id, rank, word, score)``.

    A word's count weighs more the fewer books use it, and nothing if all do, so words
    like "the" never lead.  Scores are rounded to six decimals; ties go to the word.
    """
    books = index.agg(F.count_distinct("book_id")).scalar()
    used = index.groupBy("word").agg(F.count_distinct("book_id").alias("n"))
    scored = index.join(used, "word").select("book_id", "word", F.round(F.col("count") * F.log(books / F.col("n")), 6).alias("score"))
    ranked = rank_within(scored.where("score <> 0"), "book_id", [F.desc("score"), F.asc("word")], _check_k(k))
    return ranked.select("book_id", "rank", "word", "score")
