"""Credentials in texts: known patterns, then a Markov test for random-looking strings.

Two character Markov models, one of secrets and one of ordinary identifiers, are counted from
labelled strings.  Only strings made up of known words count as ordinary, so keys that no pattern
finds do not teach the model to pass them.  Any long string whose log-likelihood ratio per
character is higher than nearly all ordinary identifiers reach is reported besides the pattern
matches.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.columns import cut_text, once, running, running_sums
from repopulse.session import cut_lineage

KINDS = ("assign", "access", "hex", "random")
#: A keyword, a sign and the value in group 2; runs that start like an access key; hex digits.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
VALUE_CHARS = 12
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Whole runs of ``SYMBOLS``, and the words in them.
STRING = r"[A-Za-z0-9+/_=-]{3,}"
WORD = r"[A-Z]?[a-z]{2,}|[A-Z]{3,}"
LONG_CHARS = 20
WORDS_JOINED = 6
#: How far the counts of ordinary strings and of secrets are trusted; the rest is even chance.
#: Keys come in more alphabets than the patterns find, so half of the secret model is pure chance.
TRUSTED = (0.98, 0.5)
UNSEEN = 0.1
SPANS = "array<struct<start:int,kind:int,end:int>>"


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio of each pair of neighbouring symbols, and the least mean ratio."""

    ratios: tuple[float, ...]
    threshold: float

    def score(self, string: Column) -> Column:
        """Mean log-likelihood ratio per character of a string of ``SYMBOLS``."""
        size = len(SYMBOLS) + 1
        table = F.split(F.lit(",".join(f"{r:.3f}" for r in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
        return F.aggregate(
            codes, F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
            lambda done, code: F.struct(code.alias("last"), (
                done["sum"] + F.get(table, done["last"] * size + code)).alias("sum")),
            lambda done: done["sum"]) / F.length(string)


def known_words(strings: DataFrame) -> DataFrame:
    """Distinct lower-case words that stand alone or in at least two different ones of ``strings``.

    A key, however often it is repeated, is one string, so its letters do not become words.
    """
    alone = (F.length("string") < LONG_CHARS) & F.col("string").rlike("^[A-Za-z]+$")
    return (strings.select(alone.alias("alone"), F.explode(F.array_distinct(F.transform(
                F.regexp_extract_all("string", F.lit(WORD), F.lit(0)), F.lower))).alias("word"))
            .groupBy("word").agg(F.sum(F.when(F.col("alone"), 2).otherwise(1)).alias("n"))
            .where("n > 1").select("word"))


def join_words(words: DataFrame) -> DataFrame:
    """(string): all the words, some at a time, written together in the usual ways."""
    groups = words.count() // WORDS_JOINED + 1
    joined = [F.array_join("words", "_"), F.array_join("words", "-"), F.array_join("words", "/"),
              F.array_join(F.transform("words", F.initcap), ""), F.upper(F.array_join("words", "_"))]
    return (words.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups)).alias("group"))
            .agg(F.array_sort(F.collect_list("word")).alias("words"))
            .select(F.get(F.array(*joined), F.pmod("group", F.lit(len(joined))).cast("int")).alias("string")))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(string, secret): all distinct strings of the documents whose class is known.

    Values that the keyword and access-key patterns find count as secrets.  Ordinary are long
    strings with at least four fifths of their letters in known words, and the known words of the
    documents joined to identifiers.  Other long strings may be either, so they have no label.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.concat(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)),
                      F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)))
    plain = F.regexp_extract_all(text, F.lit(STRING), F.lit(0))
    strings = cut_lineage(
        docs.select(F.explode(F.concat(
            F.transform(marked, lambda s: F.struct(s.alias("string"), F.lit(1).alias("secret"))),
            F.transform(plain, lambda s: F.struct(s.alias("string"), F.lit(0).alias("secret")))))
            .alias("found")).select("found.*")
        .groupBy("string").agg(F.max("secret").alias("secret")))
    unmarked = strings.where((F.col("secret") == 0) & ~F.col("string").rlike(f"{HEX}|{ACCESS}|{ASSIGN}"))
    words = cut_lineage(known_words(unmarked))
    ordinary = (unmarked.where(F.length("string") >= LONG_CHARS)
                .select("string", F.explode_outer(F.transform(
                    F.regexp_extract_all("string", F.lit(WORD), F.lit(0)), F.lower)).alias("word"))
                .join(words.withColumn("known", F.length("word")), "word", "left")
                .groupBy("string").agg(F.coalesce(F.sum("known"), F.lit(0)).alias("known"))
                .where(F.col("known") >= 0.8 * F.length(F.regexp_replace("string", "[^A-Za-z]", "")))
                .select("string").union(join_words(words)).distinct())
    secret = strings.where((F.col("secret") == 1) & (F.length("string") >= VALUE_CHARS)).select("string")
    return ordinary.withColumn("secret", F.lit(0)).unionByName(secret.withColumn("secret", F.lit(1)))


def train_random_strings(strings: DataFrame, ordinary_kept: float = 0.999) -> RandomStringModel:
    """Count both Markov models from (string, secret) rows.

    A fifth of the strings, chosen by hash, is kept from the counts to set the threshold.  It lets
    ``ordinary_kept`` of the long ordinary strings pass as harmless, and lies halfway from there to
    the scores of the secrets where those are higher.  Without rows the ratio is zero and nothing
    is reported.
    """
    strings = cut_lineage(strings)
    held = F.pmod(F.xxhash64("string"), F.lit(5)) == 0
    codes = F.transform(F.split("string", ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(0)), "codes"), "codes").cast("array<struct<a:int,b:int>>")
    counted = (strings.where(~held).select("secret", codes.alias("codes"))
               .select("secret", F.explode(F.slice(pairs, F.lit(1), F.size("codes"))).alias("p"))
               .groupBy("secret", "p.a", "p.b").count().collect())
    size = len(SYMBOLS) + 1
    counts = [[UNSEEN] * size * size for _ in range(2)]
    for r in counted:
        counts[r["secret"]][r["a"] * size + r["b"]] += r["count"]
    totals = [[sum(c[a * size:(a + 1) * size]) for a in range(size)] for c in counts]
    chance = [[trusted * n / total[i // size] + (1 - trusted) / size for i, n in enumerate(c)]
              for trusted, c, total in zip(TRUSTED, counts, totals)]
    ratios = tuple(log(secret) - log(ordinary) for ordinary, secret in zip(*chance))
    model = RandomStringModel(ratios, 0.0)
    score = model.score(F.col("string"))
    ordinary, secret = (strings.where(held).select("secret", F.length("string").alias("n"), score.alias("score")).agg(
        F.percentile_approx(F.when((F.col("secret") == 0) & (F.col("n") >= LONG_CHARS), F.col("score")), ordinary_kept),
        F.percentile_approx(F.when(F.col("secret") == 1, F.col("score")), 0.05)).first())
    least = max(ordinary or 0.0, 0.1)
    return RandomStringModel(ratios, (least + max(secret or 0.0, least)) / 2)


def _matches(text: Column, pattern: str, kind: int, least_value: int = 0) -> Column:
    """Spans of all matches in code points, from the lengths of the text between and in them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if least_value else whole
    parts = F.arrays_zip(F.split(text, pattern, -1), whole, value).cast(
        "array<struct<before:string,match:string,value:string>>")

    def spans(parts: Column) -> Column:
        length = lambda part: F.coalesce(F.length(part), F.lit(0))
        ends = running_sums(F.transform(parts, lambda p: length(p["before"]) + length(p["match"])))
        return F.filter(F.zip_with(parts, ends, lambda p, end: F.when(
            F.length(p["value"]) >= least_value, F.struct((end - F.length(p["match"])).alias("start"), F.lit(kind).alias("kind"),
                                                          end.alias("end")))), lambda s: s.isNotNull()).cast(SPANS)

    return F.when(text.rlike(pattern), once(parts, spans)).otherwise(F.array().cast(SPANS))


def _apart_from(base: Column, found: Column) -> Column:
    """Those spans of ``found``, all of the last kind, that overlap none of ``base``.

    In order of their start, a span is free if no earlier one of ``base`` reaches it and it ends before the next.
    """
    last, far = len(KINDS) - 1, (1 << 31) - 1

    def free(spans: Column) -> Column:
        reached = running(F.transform(spans, lambda s: F.when(s["kind"] < last, s["end"]).otherwise(0)), F.greatest)
        ahead = F.reverse(running(F.transform(F.reverse(spans), lambda s: F.when(
            s["kind"] < last, F.lit(far) - s["start"]).otherwise(0)), F.greatest))
        alone = F.zip_with(F.zip_with(spans, reached, lambda s, r: F.when((s["kind"] == last) & (r <= s["start"]), s)),
                           ahead, lambda s, a: F.when(F.lit(far) - a >= s["end"], s))
        return F.filter(alone, lambda s: s.isNotNull())

    return F.when(F.size(found) == 0, found).otherwise(once(F.array_sort(F.concat(base, found)), free))


def find_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """``docs`` with ``base_spans`` (pattern matches) and ``secret_spans`` (all findings).

    Spans are (start, kind, end) in code points, end exclusive, kind an index of ``KINDS``, in
    order of start and kind.  A random-looking string is added only where no pattern matched.
    A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(_matches(text, ASSIGN, 0, VALUE_CHARS), _matches(text, ACCESS, 1), _matches(text, HEX, 2))
    strings = cut_text(text, F.transform("__long", lambda s: F.struct(
        s["start"].alias("start"), (s["end"] - s["start"]).alias("length"))))
    random = F.filter(F.zip_with("__long", strings, lambda s, string: F.when(model.score(string) > model.threshold, s)),
                      lambda s: s.isNotNull())
    return (docs.withColumn("base_spans", F.array_sort(base)).withColumn("__long", _matches(text, LONG_STRING, 3))
            .withColumn("__long", _apart_from(F.col("base_spans"), F.col("__long")))
            .withColumn("secret_spans", F.when(F.size("__long") == 0, F.col("base_spans"))
                        .otherwise(F.array_sort(F.concat("base_spans", random)))).drop("__long"))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def mask_secrets(docs: DataFrame, model: RandomStringModel, mark: str = "[secret]") -> DataFrame:
    """The documents, all of them and with the same columns, with every finding replaced by ``mark``.

    Overlapping findings get one mark.  ``n_chars`` follows the new text where there is one.
    """
    found = find_secrets(docs.select(F.struct("*").alias("doc"), "text"), model)

    def masked_text(reached: Column) -> Column:
        """The text between the findings; ``reached`` is how far the findings up to each one extend."""
        gaps = F.transform("secret_spans", lambda s, i: F.struct(
            F.coalesce(F.get(reached, i - 1), F.lit(0)).alias("start"),
            (s["start"] - F.coalesce(F.get(reached, i - 1), F.lit(0))).alias("length")))
        last = F.element_at(reached, -1)
        rest = F.struct(last.alias("start"), (F.length("text") - last).alias("length"))
        return F.array_join(cut_text(F.col("text"), F.array_append(F.filter(gaps, lambda g: g["length"] >= 0), rest)), mark)

    masked = once(running(F.transform("secret_spans", lambda s: s["end"]), F.greatest), masked_text)
    clean = F.size("secret_spans") == 0
    result = found.select("doc", F.when(clean, F.col("text")).otherwise(masked).alias("masked"), clean.alias("clean"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("masked")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("clean"), columns["n_chars"]).otherwise(
            F.length("masked")).cast(docs.schema["n_chars"].dataType)
    return result.select(*[c.alias(name) for name, c in columns.items()])
