"""Toxicity: a character n-gram linear classifier scaled by naive Bayes log-count ratios.

A text is the set of its lower-cased byte n-grams, hashed into a fixed number of slots.
Training counts, in Spark, in how many toxic and clean texts each slot occurs; the slots
whose rates differ beyond chance become features, each scaled by its log-count ratio, and
a logistic regression over the scaled features gives the weights.  The fitted model is a
few thousand numbers whatever the size of the corpus, so scoring is one pass over the
texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.session import cut_lineage

SLOT_BITS = 20
ORDERS = (4, 5)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams with their weights (log-count ratio included) and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_slots(text: bytes) -> np.ndarray:
    """Hash slots of all n-grams of one lower-cased text, repeats included."""
    codes = np.frombuffer(b" " + text.translate(LOWER) + b" ", np.uint8).astype(np.uint32)
    found = []
    for n in ORDERS:
        if len(codes) < n:
            continue
        size = len(codes) - n + 1
        h = codes[:size].copy()
        for i in range(1, n):
            h *= np.uint32(0x01000193)
            h ^= codes[i:i + size]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        found.append(h >> np.uint32(32 - SLOT_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def training_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` labelled texts of each class: (text, toxic, weight).

    ``labels`` has (doc_id, toxic); rows with a null in either are left out, and a document
    labelled twice counts as toxic if any label says so.  The sample is the same on every
    run: the rows whose hashed ids come first.  ``weight`` is how many labelled rows of its
    class each sampled row stands for.  The sampled labels are at most two times the bound,
    so they are broadcast to the texts instead of shuffling the texts.
    """
    labelled = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
                .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    picked = None
    for toxic in (0, 1):
        rows = (labelled.where(F.col("toxic") == toxic)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
                .withColumn("weight", F.lit(max(1.0, sizes.get(toxic, 0) / rows_per_class))))
        picked = rows if picked is None else picked.unionByName(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").drop("doc_id")


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts of this partition each slot occurs."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(_texts(batch.column(0)), batch.column(1).to_pylist()):
            counts[toxic, np.unique(ngram_slots(text))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[0, seen]),
                                      pa.array(counts[1, seen])], ["slot", "clean", "toxic"])


def _fit_logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray,
                  penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weighted logistic regression with an L2 penalty by accelerated gradient descent."""
    # All in the matrix's own 32-bit type, so that no step copies it.
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    share = (weight / weight.sum()).astype(np.float32)
    target = target.astype(np.float32)
    ridge = np.full(x.shape[1], penalty / len(x), np.float32)
    ridge[-1] = 0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        v = (share * (x @ v)) @ x
        top = np.linalg.norm(v)
        v /= top
    rate = np.float32(1 / (top / 4 + ridge.max()))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * ((share * (p - target)) @ x + ridge * ahead)
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w[:-1].astype(float), float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 6000,
                   features: int = 2000, least_surprise: float = 2.0) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled texts of each class.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, toxic).  ``features`` n-gram slots are
    kept, those whose rates in both classes differ by most standard errors and by at least
    ``least_surprise``.  With one class or no labelled text the model has no features and
    its bias says how common toxic labels are (one half without any label).
    """
    sample = cut_lineage(training_sample(docs, labels, rows_per_class))
    totals = {r["toxic"]: (r["n"], r["w"]) for r in
              sample.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
              .collect()}
    (n0, w0), (n1, w1) = totals.get(0, (0, 0.0)), totals.get(1, (0, 0.0))
    none = ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log((w1 + 1) / (w0 + 1))))
    if not n0 or not n1:
        return none
    rate0, rate1 = (F.col("clean") + 1) / (n0 + 2), (F.col("toxic") + 1) / (n1 + 2)
    error = F.sqrt(rate0 * (1 - rate0) / n0 + rate1 * (1 - rate1) / n1)
    top = (sample.select("text", "toxic")
           .mapInArrow(_count_slots, "slot long, clean long, toxic long")
           .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
           .select("slot", F.log(rate1 / rate0).alias("ratio"),
                   F.abs((rate1 - rate0) / error).alias("surprise"))
           .where(F.col("surprise") >= least_surprise)
           .orderBy(F.desc("surprise"), "slot").limit(features).collect())
    if not top:
        return none
    slots = np.array(sorted(r["slot"] for r in top))
    ratio = np.array([r["ratio"] for r in sorted(top, key=lambda r: r["slot"])])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.flatnonzero(np.isin(slots, ngram_slots(t))) for t in _texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(hits, pa.list_(pa.int64()))],
                ["toxic", "weight", "hits"])

    rows = (sample.select("text", "toxic", "weight")
            .mapInArrow(present, "toxic int, weight double, hits array<long>").toArrow())
    x = np.zeros((len(rows), len(slots)), np.float32)
    for i, hits in enumerate(rows.column("hits").to_pylist()):
        x[i, hits] = ratio[hits]
    weights, bias = _fit_logistic(x, rows.column("toxic").to_numpy(), rows.column("weight").to_numpy())
    return ToxicityModel(slots, weights * ratio, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = np.full(1 << SLOT_BITS, -1, np.int32)
        place[model.slots] = np.arange(len(model.slots))
        for column in columns:
            raw = np.empty(len(column))
            for i, t in enumerate(_texts(column)):
                hit = place[ngram_slots(t)]
                raw[i] = model.weights[np.unique(hit[hit >= 0])].sum()
            yield pa.array(1 / (1 + np.exp(-np.clip(raw + model.bias, -700, 700))))

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every document; predicted is 1 from a score of one half."""
    return (docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``limit``."""
    return docs.where(toxicity_score(F.col("text"), model) < limit)
