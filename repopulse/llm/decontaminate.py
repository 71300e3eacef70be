"""Benchmark decontamination: test passages found in documents by Wu-Manber search over words.

A table says for every block of words how far the search may jump without missing a test
string.  Only where it allows no jump are the test strings looked up that end in this block,
and compared word by word.  With windows of thirteen words most of a document is skipped.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import cut_lineage

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | bytes | None) -> list[bytes]:
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(WORDS).split()


class WordSearch:
    """Finds test strings in a text: every ``window`` of an item's words, or items that are shorter whole.

    Items are kept once, as words.  A test string is only a place in its item, listed under the hash of
    its words, so memory grows with the items' words and not with the words of all their windows.
    """

    def __init__(self, items: list[tuple[str | None, tuple[bytes, ...]]], window: int):
        self.items = items
        self.lengths = sorted({min(len(words), window) for _, words in items})
        self.shortest = self.lengths[0]
        self.block = min(2, self.shortest)
        self.furthest = self.shortest - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.places: dict[int, int | list[int]] = {}
        for n, (_, words) in enumerate(items):
            last = max(len(words) - window, 0)
            for end in range(self.block, last + self.shortest + 1):
                block = words[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.furthest), max(self.shortest - end, 0))
            for start in range(last + 1):
                self._list(hash(words[start:start + window]), n << 32 | start)

    def _list(self, key: int, place: int) -> None:
        known = self.places.setdefault(key, place)
        if isinstance(known, list):
            known.append(place)
        elif known != place:
            self.places[key] = [known, place]

    def find(self, words: tuple[bytes, ...]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, ids of the items) of every occurrence, by start; items without an id are not named."""
        shift, size, end = self.shift, self.block, self.shortest
        while end <= len(words):
            jump = shift.get(words[end - size:end], self.furthest)
            if jump:
                end += jump
                continue
            start = end - self.shortest
            for length in self.lengths:
                there = words[start:start + length]
                places = self.places.get(hash(there)) if len(there) == length else None
                if places is None:
                    continue
                same = [item_id for item_id, item, at in (
                    (*self.items[p >> 32], p & 0xFFFFFFFF) for p in (places if isinstance(places, list) else [places]))
                    if item[at:at + length] == there]
                if same:
                    yield start, start + length, {item_id for item_id in same if item_id is not None}
            end += 1


def build_searches(items: list[tuple[str | None, str | None]], window: int) -> list[WordSearch]:
    """One search for whole windows and one for items shorter than a window, if there are any."""
    shared: dict[bytes, bytes] = {}
    kinds: dict[bool, list[tuple[str | None, tuple[bytes, ...]]]] = defaultdict(list)
    for item_id, text in items:
        words = tuple([shared.setdefault(w, w) for w in words_of(text)])
        if words:
            kinds[len(words) < window].append((item_id, words))
    return [WordSearch(found, window) for found in kinds.values()]


_BUILT: dict[str, list[WordSearch]] = {}


def _searches_of(block: str, items: Broadcast, window: int) -> list[WordSearch]:
    """The searches of a block of items, built once a process; those of the block before are dropped."""
    if block not in _BUILT:
        _BUILT.clear()
        _BUILT[block] = build_searches(items.value, window)
    return _BUILT[block]


def _blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's (item_id, text) rows in lists of at most ``most_bytes`` (or one item)."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        length = len(row[1] or "") * 4
        if block and size + length > most_bytes:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += length
    yield block


def _passages(text: Column, items: list[tuple[str | None, str | None]], window: int) -> Column:
    """Per text: number of words, word ranges that test strings cover, items they come from."""
    shipped, block = SparkSession.active().sparkContext.broadcast(items), uuid.uuid4().hex

    @F.arrow_udf("struct<n_words:long,starts:array<long>,ends:array<long>,items:array<string>>")
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = _searches_of(block, shipped, window)
        for column in columns:
            rows = []
            for data in column.cast(pa.binary()).to_pylist():
                words = tuple(words_of(data))
                spans, found = [], set()
                for start, end, meaning in sorted(
                        (hit for s in searches for hit in s.find(words)), key=lambda hit: hit[:2]):
                    found |= meaning
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                rows.append((len(words), [s for s, _ in spans], [e for _, e in spans], sorted(found)))
            n, starts, ends, names = zip(*rows) if rows else ((), (), (), ())
            longs = pa.list_(pa.int64())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(starts, longs), pa.array(ends, longs),
                 pa.array(names, pa.list_(pa.string()))], ["n_words", "starts", "ends", "items"])

    return search(text)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      block_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` with a struct column ``overlap``: n_words, n_hit, items (sorted), contaminated.

    An item is found if ``window`` of its consecutive words stand in the document, or all of
    them if it has fewer; every document word inside such a passage is hit.  A document is
    contaminated if a twentieth of its words or more are.  Benchmark items go out in blocks of
    at most ``block_bytes``, each searched in a pass of its own over the documents: a process holds
    the index of one block, however large the benchmark is, and no join is needed.  Null texts have no words; items with a null id count for n_hit
    but are not listed; an item id that occurs twice is listed once.
    """
    parts = []
    for k, items in enumerate(_blocks(benchmark, block_bytes)):
        if k:
            docs = cut_lineage(docs)
        parts.append(f"__passages_{k}")
        docs = docs.withColumn(parts[-1], _passages(F.col("text"), items, window))
    spans = F.array_sort(F.flatten(F.array(*[
        F.arrays_zip(F.col(p)["starts"], F.col(p)["ends"]).cast("array<struct<start:long,end:long>>")
        for p in parts])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("total")),
        lambda done, s: F.struct(
            F.greatest(done["reach"], s["end"]).alias("reach"),
            (done["total"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(done["reach"], s["start"])))
            .alias("total")),
        lambda done: done["total"])
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts]))))
    n_words = F.col(parts[0])["n_words"]
    return (docs.withColumn("overlap", F.struct(n_words.alias("n_words"), covered.alias("n_hit"),
                                                items.alias("items")))
            .withColumn("overlap", F.col("overlap").withField("contaminated", F.expr(
                "overlap.n_hit > 0 AND 20 * overlap.n_hit >= overlap.n_words")))
            .drop(*parts))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage of any weight."""
    kept = benchmark_overlap(docs.select(F.struct("*").alias("doc"), "text"), benchmark, window)
    return kept.where("NOT overlap.contaminated").select("doc.*")
