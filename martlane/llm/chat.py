"""Format chat records of mixed layouts with one template, and read the result back.

Records arrive as JSON, or as columns of a table, in whatever layout their source uses. The nested
field paths of a record are hashed to a fingerprint; a fingerprint selects the
declarative mapping (``LAYOUTS``) that turns the record into canonical turns,
each a role and a text. Unknown fields don't take part in the fingerprint, so a
record may carry extra columns. Records of no known layout, broken JSON and
NULL give NULL turns; an empty list of messages gives no turns. Spark's JSON
functions can't read texts of over LONGEST_JSON_TEXT characters: a longer JSON record is an error,
never a missing conversation. Records in columns have no such limit.

The template marks each turn with control strings. The same strings inside a
text are escaped, so no text can end its turn or open another, and the escape
is reversible. ``loss_spans`` lists where assistant texts stand in the
formatted string, in code points.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"
LONGEST_JSON_TEXT = 20_000_000


@dataclass(frozen=True)
class Layout:
    """A record layout: either a list of messages, or top-level fields that hold one turn each.

    ``messages``: field of the list, then the fields of role and text in its items.
    ``renamed``: whether the list's roles go by other names (``ROLES``).
    ``turns``: (role, fields) in order; the texts of several fields are joined by a blank line.
    """

    messages: tuple[str, str, str] | None = None
    renamed: bool = False
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> list[str]:
        if self.messages:
            items, role, text = self.messages
            return sorted([items, f"{items}[].{role}", f"{items}[].{text}"])
        return sorted(f for _, fields in self.turns for f in fields)


LAYOUTS = (
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value"), renamed=True),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)
# Names that some layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _hash_of_known(paths: Column) -> Column:
    known = sorted({p for layout in LAYOUTS for p in layout.paths})
    return F.xxhash64(F.array_sort(F.array_distinct(F.filter(paths, lambda p: p.isin(known)))))


def fingerprint(record: Column) -> Column:
    """Hash of the sorted nested field paths of a JSON record, as far as any layout knows them."""
    paths = F.json_object_keys(record)
    for items in sorted({layout.messages[0] for layout in LAYOUTS if layout.messages}):
        inner = F.json_object_keys(F.get_json_object(record, f"$.{items}[0]"))
        nested = F.transform(inner, lambda k, items=items: F.concat(F.lit(f"{items}[]."), k))
        paths = F.concat(paths, F.coalesce(nested, F.array().cast("array<string>")))
    return F.when(F.length(record) > LONGEST_JSON_TEXT, F.raise_error(F.lit("a chat record is too long to be read as JSON")).cast("long")).otherwise(_hash_of_known(paths))


def _paths_of(kind: StructType) -> dict[str, str]:
    """Nested field paths of records in columns, each with the top-level field that it belongs to."""
    found = {}
    for f in kind:
        found[f.name] = f.name
        if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            found |= {f"{f.name}[].{inner}": f.name for inner in f.dataType.elementType.names}
    return found


def column_fingerprint(record: Column, kind: StructType) -> Column:
    """The same hash for a record in columns; fields that are NULL count as missing, as in JSON."""
    paths = [F.when(record[top].isNotNull(), F.lit(path)) for path, top in _paths_of(kind).items()]
    return _hash_of_known(F.array_compact(F.array(*paths)))


def _turns(record: Column, layout: Layout, in_columns: bool) -> Column:
    if layout.messages:
        items, role, text = layout.messages
        parsed = record if in_columns else F.from_json(record, f"`{items}` array<struct<`{role}`:string,`{text}`:string>>")
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])

        def canonical(name: Column) -> Column:
            return F.coalesce(names[name], name) if layout.renamed else name

        return F.transform(
            parsed[items],
            lambda m: F.struct(
                canonical(F.coalesce(m[role], F.lit(""))).alias("role"),
                F.coalesce(m[text], F.lit("")).alias("text"),
            ),
        )
    fields = [f for _, names in layout.turns for f in names]
    parsed = record if in_columns else F.from_json(record, ", ".join(f"`{f}` string" for f in fields))
    return F.array(
        *[
            F.struct(
                F.lit(role).alias("role"),
                F.concat_ws("\n\n", *[F.when(parsed[f] != "", parsed[f]) for f in names]).alias("text"),
            )
            for role, names in layout.turns
        ]
    )


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``turns``: the canonical turns of the column ``record``, JSON text or a struct."""
    kind = records.schema[record].dataType
    in_columns = isinstance(kind, StructType)
    marked = records.withColumn("_layout", column_fingerprint(F.col(record), kind) if in_columns else fingerprint(F.col(record)))
    chosen = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        if in_columns and not set(layout.paths) <= set(_paths_of(kind)):
            continue
        of_layout = F.xxhash64(F.array(*[F.lit(p) for p in layout.paths]))
        # Messages without items carry no nested paths; their list alone identifies them.
        alone = F.xxhash64(F.array(F.lit(layout.messages[0]))) if layout.messages else of_layout
        matches = F.col("_layout").isin(of_layout, alone) if layout.messages else F.col("_layout") == of_layout
        chosen = F.when(matches, _turns(F.col(record), layout, in_columns).cast(TURNS)).otherwise(chosen)
    return marked.withColumn("turns", chosen).drop("_layout")


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, also into those that hold backslashes already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(df: DataFrame, turns: str = "turns") -> DataFrame:
    """``df`` with ``formatted`` (all turns in the template) and ``loss_spans`` (start and length of assistant texts)."""
    pieces = F.transform(
        F.coalesce(F.col(turns), F.array().cast(TURNS)),
        lambda t: F.struct(
            t.role.alias("role"),
            F.concat(F.lit(START), escape(t.role), F.lit(MIDDLE)).alias("head"),
            escape(t.text).alias("body"),
        ),
    )
    df = df.withColumn("_pieces", pieces)
    whole = F.array_join(F.transform("_pieces", lambda p: F.concat(p.head, p.body, F.lit(END + "\n"))), "")
    # A running position gives each text's place without measuring what precedes it again.
    state = "struct<at:int,spans:array<struct<start:int,length:int>>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")).cast(state)
    placed = F.aggregate(
        "_pieces",
        empty,
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END) + 1).alias("at"),
            F.when(
                p["role"] == "assistant",
                F.concat(
                    s["spans"],
                    F.array(F.struct((s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ).cast(state),
    )
    return df.withColumns({"formatted": whole, "loss_spans": placed["spans"]}).drop("_pieces")


def read_back(formatted: Column) -> Column:
    """The turns that a formatted string holds."""
    parts = F.array_remove(F.split(formatted, r"<\|im_end\|>\n"), "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.regexp_extract(p, r"(?s)^<\|im_start\|>(.*?)<\|im_sep\|>", 1)).alias("role"),
            unescape(F.regexp_replace(p, r"(?s)^<\|im_start\|>.*?<\|im_sep\|>", "")).alias("text"),
        ),
    )


def records_by_turn(rows: DataFrame) -> DataFrame:
    """Gather rows of (conv_id, turn, role, text) into one record of messages per conversation.

    Turns are ordered by number; those that share one by role and text. NULL
    numbers come first; NULL roles and texts are empty. Repeated rows stay.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), text.alias("content"))
    ordered = F.sort_array(F.collect_list(turn))
    messages = F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.content.alias("content")))
    return rows.groupBy("conv_id").agg(F.struct(messages.alias("messages")).alias("record"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn, and describe per conversation what reading the output back gives."""
    formatted = format_turns(canonical_turns(records_by_turn(rows))).select("conv_id", "formatted", "loss_spans")
    read = formatted.withColumn("turns", read_back(F.col("formatted")))
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s.start + 1, s.length))), ""
    )
    read = read.withColumn("learned", learned)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
