"""Near-duplicate documents by SimHash fingerprints, found through the pigeonring principle.

A fingerprint has 64 bits: bit i is set if it is set in over half of the hashes of the text's
word shingles.  To find fingerprints that differ in few bits, the bits are dealt into segments
on a ring.  If two fingerprints differ in at most ``k`` bits over ``m`` segments, then from some
segment on, every run of ``l`` consecutive segments differs in at most ``l * k / m`` bits.  The
first segments of such a run must therefore be equal, which makes them a join key, and the rest
of the run is checked before the full distance is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.components import connected_components
from repopulse.session import cut_lineage, new_run_dir

BITS = 64
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Fingerprint of one UTF-8 text; words are split at ASCII white space."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    h = np.array([hashed(joined[a:b], seed) for a, b in zip(starts, ends[n - 1:].tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(h), 4096):
        block = h[k:k + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(h)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text as a signed long; null and empty texts have fingerprint zero."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = [simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return compute(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """(shift, width) of each segment on the ring."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    bits = sum(((1 << width) - 1) << shift for shift, width in segments)
    return bits - (1 << BITS) if bits >= 1 << (BITS - 1) else bits


def close_pairs(prints: DataFrame, max_distance: int = 2, segments: int = 5,
                most_in_bucket: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``max_distance`` or fewer bits.

    ``prints`` has one column ``fp`` of distinct longs.  Buckets of fingerprints that share the
    key of a run are compared pair by pair while they hold at most ``most_in_bucket``.  Members
    of larger buckets are linked without pairs: two fingerprints differ in at most two bits
    exactly if some value lies within one bit of both, so each is sent to its 65 neighbouring
    values, where at most 65 distinct fingerprints can meet.  Both ways are exact.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    ring = _segments(segments)
    budget = [(length + 1) * max_distance // segments for length in range(segments)]
    equal = max(1, sum(b == 0 for b in budget))
    runs = [[ring[(start + i) % segments] for i in range(segments)] for start in range(segments)]
    keyed = prints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_mask(run[:equal]))) for run in runs])).alias("run", "key"))
    full = keyed.groupBy("run", "key").count().where(F.col("count") > most_in_bucket).drop("count")
    full = cut_lineage(full)
    differ = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    within = F.lit(False)
    for start, run in enumerate(runs):
        chain = F.col("l.run") == start
        for length in range(equal, segments - 1):
            chain &= F.bit_count(differ.bitwiseAND(F.lit(_mask(run[:length + 1])))) <= budget[length]
        within |= chain
    small = keyed.join(full, ["run", "key"], "left_anti")
    pairs = (small.alias("l").join(small.alias("r"), (F.col("l.run") == F.col("r.run"))
                                   & (F.col("l.key") == F.col("r.key")) & (F.col("l.fp") < F.col("r.fp"))
                                   & within & (F.bit_count(differ) <= max_distance))
             .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")))
    if full.isEmpty():
        return pairs
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_mask([(i, 1)])) for i in range(BITS)])
    near = (keyed.join(full, ["run", "key"], "left_semi").select("fp").distinct()
            .select("fp", F.explode(F.transform(flips, lambda x: F.col("fp").bitwiseXOR(x))).alias("value"))
            .groupBy("value").agg(F.collect_set("fp").alias("met")).where(F.size("met") > 1))
    hub = F.array_min("met")
    if max_distance == 1:
        near, hub = near.where(F.array_contains("met", F.col("value"))), F.col("value")
    return pairs.union(near.select(hub.alias("a"), F.explode("met").alias("b")).where("a <> b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest doc_id that links reach.  Equal fingerprints are merged
    before any comparison, so a group of copies counts as one however large it is.  Null and
    empty texts have fingerprint zero and are linked like any other.  Null ids never become a
    ``component_id`` unless a whole group has none.
    """
    found = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    classes = cut_lineage(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_pairs(classes.select("fp"), max_distance))
    members = cut_lineage(classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                          .withColumn("root", F.coalesce("root", "fp")))
    lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (found.join(members.join(lowest, "root").select("fp", "component_id"), "fp")
            .select("doc_id", "fp", "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Rows are told apart by a stored number, so equal and missing ids do no harm.  Among equal ids
    the first row stays; a row without an id stays only if its whole group has none.
    """
    path = new_run_dir(docs.sparkSession, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")
    groups = near_duplicate_groups(numbered.select(key.alias("doc_id"), "text"), shingle_words, max_distance)
    gone = groups.where("doc_id.__row <> component_id.__row").select("doc_id.__row")
    return numbered.join(gone, "__row", "left_anti").select(docs.columns)
