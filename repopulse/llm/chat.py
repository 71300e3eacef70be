"""Chat formatting: records of many layouts become canonical turns, then one marked-up text.

A record's layout is recognised by a fingerprint: the hash of those of its nested field paths that
layouts know.  It is looked up in a table of all known fingerprints, which names the declarative
mapping that says where the turns are.  Tables of typed columns have one fingerprint, taken from their
schema; JSON records are fingerprinted one by one, so files that mix layouts need no sorting out
beforehand.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm.columns import cut_text, running_sums

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
TURN = "struct<role:string,text:string>"
#: Speaker names in use elsewhere, and the roles they stand for.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record are.

    ``fields`` lists single turns as (field, role), in order; ``turns`` names an array of further turns,
    each with its role and text under one of the given names.  ``optional`` fields may be absent.
    """

    fields: tuple[tuple[str, str], ...] = (("system", "system"),)
    optional: tuple[str, ...] = ("system",)
    turns: str = ""
    roles: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()

    def shapes(self) -> Iterator[str]:
        """The field paths of every record this layout covers."""
        needed = [name for name, _ in self.fields if name not in self.optional]
        inner = [self.roles, self.texts] if self.turns else []
        for fields in _subsets(self.optional):
            for names in product(*[[s for s in _subsets(group) if s] for group in inner]):
                yield shape_of([*needed, *fields, *(f"{self.turns}[].{n}" for group in names for n in group)])


def _subsets(names: Sequence[str]) -> list[tuple[str, ...]]:
    return [chosen for size in range(len(names) + 1) for chosen in combinations(names, size)]


def _single(*fields: tuple[str, str], optional: tuple[str, ...] = ()) -> Layout:
    return Layout((("system", "system"), *fields), ("system", *optional))


LAYOUTS = (
    Layout(turns="messages", roles=("role",), texts=("content", "text")),
    Layout(turns="conversations", roles=("from", "role"), texts=("value", "content")),
    _single(("prompt", "user"), ("response", "assistant")),
    _single(("prompt", "user"), ("completion", "assistant")),
    _single(("question", "user"), ("answer", "assistant")),
    _single(("instruction", "user"), ("input", "user"), ("output", "assistant"), optional=("input",)),
)


def shape_of(paths: Iterable[str]) -> str:
    return ",".join(sorted(paths))


def fingerprint(shape: str) -> str:
    return hashlib.sha256(shape.encode()).hexdigest()


def record_fingerprint(record: Column, layouts: Sequence[Layout]) -> Column:
    """Fingerprint of each variant record: the hash of those of its field paths that any layout knows.

    A field that holds a list or an object where a text belongs has a path of its own.
    """
    def path(name: str, present: Column, nested: Column) -> Column:
        return F.when(present, F.concat(F.lit(name), F.when(nested, "{}").otherwise("")))

    nested = lambda value: F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")

    def inside(array: str, name: str) -> Column:
        turns = F.try_variant_get(record, f"$.{array}", "array<variant>")
        get = lambda turn: F.try_variant_get(turn, f"$.{name}", "variant")
        return path(f"{array}[].{name}", F.exists(turns, lambda t: get(t).isNotNull()),
                    F.exists(turns, lambda t: get(t).isNotNull() & nested(get(t))))

    paths = {}
    for layout in layouts:
        for name, _ in layout.fields:
            value = F.try_variant_get(record, f"$.{name}", "variant")
            paths[name] = path(name, value.isNotNull(), nested(value))
        for name in (*layout.roles, *layout.texts):
            paths[f"{layout.turns}[].{name}"] = inside(layout.turns, name)
    return F.sha2(F.concat_ws(",", *[paths[name] for name in sorted(paths)]), 256)


def _role(name: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.coalesce(F.try_element_at(known, name), name, F.lit(""))


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a variant record that has this layout."""
    text = lambda value, names: F.coalesce(*[F.try_variant_get(value, f"$.{n}", "string") for n in names], F.lit(""))
    turn = lambda role, said: F.struct(role.alias("role"), said.alias("text"))
    single = F.filter(F.array(*[
        F.when(F.try_variant_get(record, f"$.{name}", "variant").isNotNull(), turn(F.lit(role), text(record, [name])))
        for name, role in layout.fields]), lambda t: t.isNotNull()).cast(f"array<{TURN}>")
    if not layout.turns:
        return single
    return F.concat(single, F.transform(F.try_variant_get(record, f"$.{layout.turns}", "array<variant>"), lambda t: turn(
        _role(text(t, layout.roles)), text(t, layout.texts))).cast(f"array<{TURN}>"))


def turns_from_records(records: DataFrame, record: str = "record",
                       layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``turns`` (array of role and text), read from JSON text in ``record``.

    Every record has one fingerprint, which is looked up among those of all layouts.  Fields that no
    layout knows do not matter.  ``turns`` is null for invalid JSON and for mixtures of fields that
    nobody described, so those rows can be looked at and lose no text; null texts become empty.
    """
    value = F.try_parse_json(F.col(record))
    known: dict[str, int] = {}
    for number, layout in enumerate(layouts):
        for shape in layout.shapes():
            known.setdefault(fingerprint(shape), number)
    table = F.create_map(*[F.lit(x) for entry in known.items() for x in entry])
    chosen = records.withColumn("__layout", F.try_element_at(table, record_fingerprint(value, layouts)))
    turns = F.lit(None).cast(f"array<{TURN}>")
    for number, layout in enumerate(layouts):
        turns = F.when(F.col("__layout") == number, _turns(value, layout)).otherwise(turns)
    return chosen.withColumn("turns", turns).drop("__layout")


@dataclass(frozen=True)
class TurnRows:
    """A table with one row per turn: which columns hold what."""

    conversation: str
    order: str
    role: str
    text: str


TURN_TABLES = (TurnRows("conv_id", "turn", "role", "text"),
               TurnRows("conversation_id", "position", "speaker", "message"))


def _table_fingerprints(tables: Sequence[TurnRows]) -> dict[str, TurnRows]:
    """The mapping of every schema that has the columns of a table, and maybe some of the others' too."""
    every = {column for table in tables for column in astuple(table)}
    found: dict[str, TurnRows] = {}
    for table in tables:
        for more in _subsets(sorted(every - set(astuple(table)))):
            found.setdefault(fingerprint(shape_of([*astuple(table), *more])), table)
    return found


def turns_from_rows(rows: DataFrame, tables: tuple[TurnRows, ...] = TURN_TABLES) -> DataFrame:
    """(conv_id, turns) from a table with one row per turn, whose schema selects the mapping.

    Columns that no mapping knows are ignored.  Turns are in order of their number, equal numbers
    by role and text, missing numbers first; repeated rows stay repeated.  Null roles and texts
    become empty, and rows without a conversation form one of their own.
    """
    every = {column for table in tables for column in astuple(table)}
    plain = [f.name for f in rows.schema if f.name in every and not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    table = _table_fingerprints(tables).get(fingerprint(shape_of(plain)))
    if table is None:
        raise ValueError(f"no turn layout has the columns {rows.columns}")
    turn = F.struct(F.col(table.order).alias("order"), F.coalesce(table.role, F.lit("")).alias("role"),
                    F.coalesce(table.text, F.lit("")).alias("text"))
    return (rows.groupBy(F.col(table.conversation).alias("conv_id"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).cast(f"array<{TURN}>")))


def escape(text: Column) -> Column:
    """The text without control strings: each ``<|`` gets a backslash, each ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conversations`` with ``formatted`` and ``loss_spans`` in place of ``turns``.

    A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
    break.  ``loss_spans`` are (start, length) in code points of the texts to learn from, as they
    stand in ``formatted``.
    """
    escaped = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == learn).alias("learn")))
    tail = f"{END}\n"
    ends = running_sums(F.transform("__parts", lambda p: F.length(p["head"]) + F.length(p["body"]) + len(tail)))
    spans = F.transform(F.filter(F.arrays_zip(F.col("__parts").alias("part"), F.col("__ends").alias("end")),
                                 lambda z: z["part"]["learn"]), lambda z: F.struct(
        (z["end"] - len(tail) - F.length(z["part"]["body"])).alias("start"), F.length(z["part"]["body"]).alias("length")))
    return (conversations.withColumn("__parts", escaped).withColumn("__ends", ends)
            .withColumn("formatted", F.array_join(F.transform("__parts", lambda p: F.concat(
                p["head"], p["body"], F.lit(tail))), ""))
            .withColumn("loss_spans", spans).drop("__parts", "__ends", "turns"))


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted conversation, exactly as they were before formatting."""
    turns = F.slice(F.split(formatted, re.escape(START)), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
        unescape(F.substring_index(F.substr(t, F.instr(t, F.lit("\n")) + 1, F.length(t)), END, 1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(cut_text(formatted, loss_spans), unescape), "")
