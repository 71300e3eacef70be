"""Column expressions over long arrays and texts whose time grows with the length, not its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 4096


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an int array, it and all before it combined, a sum or a maximum say.

    Zero must change nothing.  Every pass adds what stands twice as far back as in the last one, so a
    few passes reach the start.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int"))
    return F.aggregate(passes, numbers, lambda done, k: F.transform(done, lambda x, i: combine(
        x, F.coalesce(F.get(done, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0)))))


def running_sums(numbers: Column) -> Column:
    return running(numbers, lambda a, b: a + b)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with a ``value`` that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def cut_text(text: Column, spans: Column) -> Column:
    """The pieces of ``text`` at ``spans`` (start, length in code points).

    The text is first cut into chunks, so no piece is looked for from the start of the text.
    """
    def piece(chunks: Column, s: Column) -> Column:
        first, last = F.floor(s["start"] / CHUNK), F.floor((s["start"] + s["length"]) / CHUNK)
        near = F.array_join(F.slice(chunks, first.cast("int") + 1, (last - first).cast("int") + 1), "")
        return F.substr(near, s["start"] % CHUNK + 1, s["length"])

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return once(chunks, lambda c: F.transform(spans, lambda s: piece(c, s)))
