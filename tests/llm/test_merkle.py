"""The manifest against a plain recursive one over small tables, with ties, nulls and lone rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from repopulse.llm.jobs import verify_documents
from repopulse.llm.merkle import row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _found():
    """A later reading, made up for the test: some texts come back in lower case."""
    return F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                  F.translate("text", "TÜP", "tÜp")).otherwise(F.col("text"))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, lower=False):
    text = row["text"]
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes):
    """The top of a list of digests, and for every one of them the siblings on the way there."""
    ways, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            ways[i] += "".join(run[:place % 16] + run[place % 16 + 1:])
        nodes = [_sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], ways


def _expected(rows):
    import zlib
    groups = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    tops, found = [], []
    for group in groups:
        mine = sorted((r for r in rows if r["source"] == group),
                      key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
        top, ways = _climb([_leaf(r) for r in mine])
        tops.append(top)
        found.append((mine, top, ways))
    root, above = _climb(tops)
    result = []
    for (mine, top, ways), way in zip(found, above):
        for row, own in zip(mine, ways):
            changed = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            same = not changed or _leaf(row, True) == _leaf(row)
            result.append((row["doc_id"], _leaf(row), top, root, _sha(own + way), same))
    return sorted(result, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {"a": 300}, {"a": 17, None: 1, "ä": 16},
                                   {f"s{i}": 1 + i % 3 for i in range(40)} | {"hot": 270}])
def test_manifest_equals_a_plain_one(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7 % 1000 if i % 50 else None, f"Text Ünd {i}" if i % 3 else "plain" if i % 2 else None,
                         "en" if i % 4 else None, source, i if i % 5 else None))
            i += 1
    rows += rows[:2] if len(rows) > 2 else []
    docs = spark.createDataFrame(rows, SCHEMA)
    got = verify_documents(docs, _found()).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got),
                  key=repr) == _expected([r.asDict() for r in docs.collect()])
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)


def test_large_manifests_climb_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", f"s{i % 3}", 6) for i in range(400)], SCHEMA)
    small = sorted(map(tuple, verify_documents(docs, _found()).collect()))
    monkeypatch.setattr("repopulse.llm.merkle.BROADCAST_NODES", 0)
    assert sorted(map(tuple, verify_documents(docs, _found()).collect())) == small


def test_manifest_of_an_empty_table_has_no_rows(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA), _found()).count() == 0


def test_fields_cannot_be_shifted_into_each_other(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("a:", "bc"), (None, "-"), ("-", None)], "a string, b string")
    assert rows.select(row_digest(F.col("a"), F.col("b")).alias("d")).distinct().count() == 5
