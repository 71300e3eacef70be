"""Quality rules under weak supervision: rules vote, their accuracies are estimated, odds decide.

No single rule is right.  Each votes good or bad, or abstains; expectation-maximisation over all
documents' votes estimates how often each rule is right on good and on bad documents, without
labels; a document is kept by its posterior probability of being good.  Only the counts of each
vote pattern are needed for that, so the estimate covers every document at a fixed cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.session import cut_lineage

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_stops",
            "n_marked")
#: Votes: good if the first condition holds, else bad if the second does, else none.
RULES = (
    ("n_words >= 50", "n_words < 30"),
    ("200 * n_symbols < n_words", "20 * n_symbols > n_words"),
    ("50 * n_marked < n_words", "10 * n_marked > n_words"),
    ("20 * n_stops > n_words", "50 * n_stops < n_words"),
    ("n_repeat_words = 0", "10 * n_repeat_words > n_words"),
    ("3 * n_distinct > n_words", "5 * n_distinct < n_words"),
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    size = len(words) - window + 1
    if size < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    key, span = ids, 1
    while span < window:  # windows of one, two, four and eight words get numbers of their own
        step = min(span, window - span)
        pairs = key[:-step] * (int(key.max()) + 1) + key[step:]
        key, span = np.unique(pairs, return_inverse=True)[1] if span + step < window else pairs, span + step
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[twice] += 1
    np.subtract.at(starts, twice + window, 1)
    return int((np.cumsum(starts)[:-1] > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one UTF-8 text.

    n_stops counts words of up to three letters, n_marked words with a symbol in them.
    """
    words = text.split()
    if not words:
        return (0,) * len(MEASURES)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    seen = Counter(words)
    plain = text.translate(None, SYMBOLS)
    marked = 0 if len(plain) == len(text) else sum(n for w, n in seen.items() if w != w.translate(None, SYMBOLS))
    return (len(words), len(text.translate(None, SPACES).decode("utf-8", "replace")), len(text) - len(plain),
            len(lines) - len(set(lines)), repeated_words(words), len(seen),
            sum(n for w, n in seen.items() if len(w) <= 3 and w.isalpha()), marked)


def text_measures(text: Column) -> Column:
    """Struct of ``MEASURES``; a null text has no words."""
    @F.arrow_udf("struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">")
    def compute(texts: pa.Array) -> pa.Array:
        rows = [measure(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        values = np.array(rows, np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(values[:, i].copy()) for i in range(len(MEASURES))], list(MEASURES))

    return compute(text)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Share of good documents and P(vote | class) by expectation-maximisation.

    ``votes`` are the distinct patterns (-1 bad, 0 none, 1 good), ``counts`` how often each
    occurs.  The result has the shape (class bad or good, rule, vote + 1).  It starts from rules
    that are mostly right, which settles which class is the good one.
    """
    likely = np.array([[[0.5, 0.3, 0.2]], [[0.1, 0.3, 0.6]]]).repeat(votes.shape[1], axis=1)
    share, rule = 0.8, np.arange(votes.shape[1])
    for _ in range(rounds):
        odds = np.log(likely[:, rule, votes + 1]).sum(axis=2) + np.log([[1 - share], [share]])
        good = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -500, 500)))
        weight = np.stack([(1 - good) * counts, good * counts])
        new = np.stack([[np.bincount(votes[:, j] + 1, w, 3) + 1 for j in rule] for w in weight])
        likely = new / new.sum(axis=2, keepdims=True)
        share = float((weight[1].sum() + 1) / (counts.sum() + 2))
    return share, likely


def judge_quality(docs: DataFrame, rules: Sequence[tuple[str, str]] = RULES, least_words: int = 20,
                  most_repeated: int = 30, least_probability: float = 0.5) -> DataFrame:
    """(doc_id, the ``MEASURES``, base_failed, quality, kept) of every document.

    A document fails outright with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated windows.  Otherwise it is kept if its posterior
    probability of being good, ``quality``, reaches ``least_probability``.  ``rules`` are pairs
    of SQL conditions on the measures.
    """
    vote = lambda good, bad: F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0)
    measured = cut_lineage(docs.select("doc_id", text_measures(F.col("text")).alias("m"))
                           .select("doc_id", "m.*").withColumn("votes", F.array(*[vote(*r) for r in rules])))
    patterns = measured.groupBy("votes").count().collect()  # at most three to the power of the rules
    votes = np.array([r["votes"] for r in patterns], np.int64).reshape(-1, len(rules))
    share, likely = estimate_accuracies(votes, np.array([r["count"] for r in patterns], np.float64))
    odds = F.lit(float(np.log(share / (1 - share))))
    for j, weights in enumerate(np.log(likely[1] / likely[0])):
        odds += F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.get("votes", F.lit(j)) + 2)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_probability)).drop("votes"))
