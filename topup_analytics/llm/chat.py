"""Conversations of many layouts as one chat text, with the parts to learn from marked.

Records come as messages with roles, as shared chats, as instructions or as prompts with a
response, often mixed in one table. The paths of the fields that a record fills are hashed
to a fingerprint, which selects the mapping that turns the record into turns. Everything is
built from column functions.

A text looks like this, and may be read back turn by turn::

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

``<|`` inside a text is written ``<||``, so no text can open or close a turn.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

# Roles of shared chats, where they have other names.
SHARED_ROLES = {"human": "user", "gpt": "assistant"}

Field = Callable[[str], Column]


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    ``needed`` and ``optional`` are field paths; ``messages[].role`` is a field of the
    structs in an array. ``turns`` gets a function from a column name to its value.
    """

    name: str
    needed: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[Field], Column]

    def path_lists(self) -> list[str]:
        """The paths of every record that this layout takes."""
        chosen = [c for n in range(len(self.optional) + 1) for c in combinations(self.optional, n)]
        return [",".join(sorted({*self.needed, *c})) for c in chosen]


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _filled(*turns: tuple[str, Column]) -> Column:
    """The turns whose text is there."""
    return F.array_compact(F.array(*[F.when(text.isNotNull(), _turn(F.lit(role), text)) for role, text in turns]))


def _shared_role(role: Column) -> Column:
    names = F.create_map(*[F.lit(name) for pair in SHARED_ROLES.items() for name in pair])
    return F.coalesce(F.try_element_at(names, role), role)


def _instruction(field: Field) -> Column:
    return _filled(("system", field("system")), ("user", F.concat_ws("\n\n", field("instruction"), field("input"))), ("assistant", field("output")))


LAYOUTS = (
    Layout("messages", ("messages[]",), ("messages[].role", "messages[].content"), lambda field: F.transform(field("messages"), lambda m: _turn(m["role"], m["content"]))),
    Layout("shared chat", ("conversations[]",), ("conversations[].from", "conversations[].value"), lambda field: F.transform(field("conversations"), lambda m: _turn(_shared_role(m["from"]), m["value"]))),
    Layout("instruction", ("instruction",), ("input", "output", "system"), _instruction),
    Layout("response", ("prompt",), ("response", "system"), lambda field: _filled(("system", field("system")), ("user", field("prompt")), ("assistant", field("response")))),
    Layout("completion", ("prompt", "completion"), ("system",), lambda field: _filled(("system", field("system")), ("user", field("prompt")), ("assistant", field("completion")))),
)


def _filled_path(path: str, schema: T.StructType) -> Column | None:
    """Whether a record fills the path; None if the table has no such field."""
    name, _, inner = path.partition("[]")
    if name not in schema.names:
        return None
    kind = schema[name].dataType
    if "[]" not in path:
        return F.col(name).isNotNull()
    if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType):
        return None
    if not inner:
        return F.col(name).isNotNull()
    field = inner[1:]
    return F.exists(name, lambda m: m[field].isNotNull()) if field in kind.elementType.names else None


def fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The hash of the field paths that a record fills, among those that any layout names."""
    paths = sorted({p for layout in layouts for p in (*layout.needed, *layout.optional)})
    filled = {p: _filled_path(p, records.schema) for p in paths}
    return F.xxhash64(F.concat_ws(",", *[F.when(there, F.lit(p)) for p, there in filled.items() if there is not None]))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id, layout, turns`` of every row of ``records``; turns are structs of role and text.

    A missing role or text in a list of messages is empty. Records that no layout takes
    have a null layout and null turns. Fields that no layout names are ignored.
    """
    def field(name: str) -> Column:
        return F.col(name) if name in records.columns else F.lit(None).cast("string")

    marked = records.withColumn("_fingerprint", fingerprint(records, layouts))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for one in reversed(layouts):
        if any(_filled_path(p, records.schema) is None for p in one.needed):
            continue
        fits = F.col("_fingerprint").isin([F.xxhash64(F.lit(paths)) for paths in one.path_lists()])
        layout, turns = F.when(fits, F.lit(one.name)).otherwise(layout), F.when(fits, one.turns(field)).otherwise(turns)
    return marked.select("conv_id", layout.alias("layout"), turns.alias("turns"))


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_turns(turns: Column) -> Column:
    """The chat text in segments of ``text`` and ``learn``; joined, they are the whole text.

    Each text of the assistant is a segment to learn from, by itself.
    """
    def segments(turn: Column) -> Column:
        # A role ends at the line's end, so a line feed inside it is written as a mark.
        role = F.replace(_escaped(turn["role"]), F.lit("\n"), F.lit("<|line|>"))
        parts = [(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), (_escaped(turn["text"]), turn["role"] == LEARNED_ROLE), (F.lit(END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), learn.alias("learn")) for text, learn in parts])

    return F.flatten(F.transform(turns, segments))


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All texts to learn from, as they were before formatting, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a chat text."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.substr(part, F.length(role) + 2)
        return F.struct(
            unescaped(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit("<|line|>"), F.lit("\n"))).alias("role"), unescaped(rest).alias("text")
        )

    parts = F.split(text, END.replace("|", "\\|"))
    return F.transform(F.filter(parts, lambda part: part != ""), turn)


def format_records(records: DataFrame) -> DataFrame:
    """``conv_id, layout, segments`` of every record; segments are null where no layout fits."""
    return canonical_turns(records).select("conv_id", "layout", format_turns(F.col("turns")).alias("segments"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table with a row per turn, ``rows(conv_id, turn, role, text)``.

    Turns follow their number, missing numbers first; turns with one number follow their
    role and text, and repeated rows each stay. A conversation is one text in the end, so
    its rows meet in one task. An empty table gives an empty result.
    """
    message = F.struct("turn", F.col("role").alias("role"), F.col("text").alias("content"))
    return format_records(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages")))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Sizes and hashes of formatted conversations, read back from their texts and segments."""
    read = formatted.select("conv_id", whole_text(F.col("segments")).alias("text"), learned_text(F.col("segments")).alias("learned"))
    read = read.select("*", read_turns(F.col("text")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
