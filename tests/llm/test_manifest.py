"""The hash tree against one built directly in Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from folio.llm import manifest

SCHEMA = "doc_id long, lang string, text string, at long, size string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climbed(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and for each first one its siblings' hashes on the way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i // 8 * 8
            path += [h for j, h in enumerate(nodes[run : run + 8], run) if j != i]
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 700, None: 1, "": 8, "fr": 65}, {f"l{i:02}": 1 + i % 3 for i in range(70)}])
def test_proofs_match_a_tree_built_directly(spark, sizes):
    rows = [(i * 7 % 1000, lang, f"Text {i} é", 5, None) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, rows[0][1], None, None, None)]
    hashed = manifest.record_hash("doc_id", "lang", "text")
    claimed = F.when(F.col("doc_id") % 3 != 0, hashed).otherwise(manifest.record_hash("doc_id", "lang", F.lower("text")))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", hashed).withColumn("claimed", F.when(F.col("doc_id").isNull(), hashed).otherwise(claimed))
    tree = manifest.build_manifest(df.repartition(5), "doc_id", "lang", "leaf")
    got = manifest.verify_rows(tree, "claimed").select("row.doc_id", "row.lang", "row.text", "leaf", "subroot", "root", "siblings", "folded_root", "verified").collect()

    def leaf(doc_id, lang, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))

    groups = defaultdict(list)
    for doc_id, lang, text, *_ in rows:
        groups[lang].append((-1 if doc_id is None else doc_id, leaf(doc_id, lang, text)))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: climbed([h for _, h in sorted(groups[lang])]) for lang in order}
    root, above = climbed([built[lang][0] for lang in order])
    wanted = sorted(
        (h, built[lang][0], root, "".join(own + above[order.index(lang)]))
        for lang in order for (_, h), own in zip(sorted(groups[lang]), built[lang][1], strict=True)
    )
    assert sorted((r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got) == wanted
    for r in got:
        honest = r["doc_id"] is None or r["doc_id"] % 3 != 0 or r["text"] == r["text"].lower()
        assert r["verified"] == honest == (r["folded_root"] == root)


def test_an_empty_table_has_no_proofs(spark):
    df = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.record_hash("text"))
    assert manifest.verify_rows(manifest.build_manifest(df, "doc_id", "lang", "leaf"), "leaf").count() == 0
