"""Chat data of many layouts as canonical turns, formatted with a reversible template.

Data sets store conversations as messages, as prompt and response, as
instruction and output, or one row per turn. The nested field paths of a record,
hashed, are its fingerprint; each known layout declares its fields and how they
become turns, and the fingerprint selects the layout. Adding a layout means
adding one declaration.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = "array<struct<turn:bigint,role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """``fields`` declares a record in DDL; ``turns`` is SQL that gives its ``(role, text)`` structs.

    A layout with one row per turn has no ``turns``: its ``turn``, ``role`` and
    ``text`` columns are canonical already.
    """

    name: str
    fields: str
    turns: str | None = None


def _pair(first: str, second: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {first}), named_struct('role', 'assistant', 'text', {second}))"


LAYOUTS = (
    Layout("turn rows", "turn bigint, role string, text string"),
    Layout("messages", "messages array<struct<role:string,content:string>>",
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("speakers", "conversations array<struct<`from`:string,value:string>>",
           "transform(conversations, m -> named_struct('role', "
           "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, 'text', m.value))"),
    Layout("prompt and response", "prompt string, response string", _pair("prompt", "response")),
    Layout("prompt and completion", "prompt string, completion string", _pair("prompt", "completion")),
    Layout("instruction", "instruction string, output string", _pair("instruction", "output")),
    Layout("instruction with input", "instruction string, input string, output string",
           _pair("concat_ws('\n\n', instruction, nullif(input, ''))", "output")),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves, such as ``messages[].role``; types do not count."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, T.StructType):
        return [path for field in kind.fields
                for path in field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)]
    return [prefix]


def fingerprint(kind: T.StructType) -> str:
    return hashlib.sha256("\n".join(sorted(field_paths(kind))).encode()).hexdigest()


def _mappings(layouts: tuple[Layout, ...]) -> tuple[dict[str, Layout], set[str]]:
    kinds = {layout: T.StructType.fromDDL(layout.fields) for layout in layouts}
    return {fingerprint(kind): layout for layout, kind in kinds.items()}, {n for kind in kinds.values() for n in kind.names}


def canonical_turns(records: DataFrame, key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: the key, ``turn`` (its order), ``role`` and ``text``.

    Columns that no layout mentions are ignored. A table whose remaining paths
    match no layout raises an error that names them. Null roles and texts are
    empty; a nested record without turns gives no row.
    """
    mappings, known = _mappings(layouts)
    kind = T.StructType([f for f in records.schema.fields if f.name in known and f.name != key])
    layout = mappings.get(fingerprint(kind))
    if layout is None:
        raise ValueError(f"no layout has the fields {sorted(field_paths(kind))}")
    if layout.turns is None:
        rows = records.select(key, F.col("turn").cast("bigint").alias("turn"), "role", "text")
    else:
        rows = records.select(key, F.posexplode(F.expr(layout.turns)).alias("turn", "_said")).select(
            key, F.col("turn").cast("bigint").alias("turn"), "_said.role", "_said.text")
    return rows.fillna("", ["role", "text"])


def _shape(kind: T.DataType) -> str:
    """Nested field names in the notation of ``schema_of_variant``, every other type as a star."""
    if isinstance(kind, T.ArrayType):
        return f"ARRAY<{_shape(kind.elementType)}>"
    if isinstance(kind, T.StructType):
        fields = sorted(kind.fields, key=lambda field: field.name)
        return f"OBJECT<{', '.join(f'{field.name}: {_shape(field.dataType)}' for field in fields)}>"
    return "*"


def canonical_json_turns(records: DataFrame, record: str, key: str = "conv_id",
                         layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of JSON records whose layout differs from row to row.

    Every row's own nested fields are fingerprinted, and its fingerprint selects
    the mapping. Returns rows like ``canonical_turns``, and one row with a null
    ``turn``, an empty role and the record as text for each record that is null,
    no JSON, or of no known layout.
    """
    layouts = tuple(layout for layout in layouts if layout.turns)
    kinds = {layout: T.StructType.fromDDL(layout.fields) for layout in layouts}
    fields = T.StructType(list({f.name: f for kind in kinds.values() for f in kind.fields}.values()))
    shape = F.schema_of_variant(F.try_parse_json(record))
    shape = F.regexp_replace(shape, r"(: )(?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]+\))?", "$1*")
    rows = records.select(F.col(key).alias("_key"), F.col(record).alias("_record"), F.sha2(shape, 256).alias("_print"),
                          F.from_json(record, fields).alias("_fields")).select("_key", "_record", "_print", "_fields.*")
    turns = F.array(F.struct(F.lit(None).cast("string").alias("role"), F.col("_record").alias("text")))
    known = F.lit(False)
    for layout, kind in kinds.items():
        matches = F.coalesce(F.col("_print") == hashlib.sha256(_shape(kind).encode()).hexdigest(), F.lit(False))
        turns, known = F.when(matches, F.expr(layout.turns)).otherwise(turns), known | matches
    return rows.select(F.col("_key").alias(key), known.alias("_known"), F.posexplode(turns).alias("_at", "_said")).select(
        key, F.when(F.col("_known"), F.col("_at").cast("bigint")).alias("turn"), "_said.role", "_said.text").fillna("", ["role", "text"])


# Strings that common chat templates and tokenizers treat as control tokens.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_RESTS = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_RESTS})")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character.

    Strings that already look broken get one more, so ``unescape`` restores
    every text exactly.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1\\$2$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``: the turn between its marks, with control strings in its text escaped.

    A conversation's training text is its turns' ``formatted`` in order. It stays
    one row per turn, so that a conversation of any length fits. Line ends in
    roles are written as ``\\n``.
    """
    role = F.replace(F.replace(escape(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return turns.withColumn("formatted", F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), escape(F.col("text")),
                                                  F.lit("<|im_end|>\n")))


def parse_formatted(formatted: str) -> list[tuple[str, str, bool]]:
    """Role, text and loss mask of every turn of a formatted text; the loss covers what assistants say."""
    found = []
    for role, text in _TURN.findall(formatted):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        found.append((unescape(role), unescape(text), unescape(role) == "assistant"))
    return found


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Turns are ordered by ``turn`` (nulls first), role and text. Sorted rows stream
    through the digests, so a task never holds a whole conversation. Returns the
    key, ``n_turns``, ``turns_sha256`` (role, line end, text, line end per turn),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``. Rows with a null key form one conversation.
    """
    kinds = pa.schema([("key", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def close() -> None:
            if state is not None:
                n, turns, chars, loss, length = state
                done.append(dict(zip(kinds.names, (current, n, turns.hexdigest(), chars, loss.hexdigest(), length))))

        for batch in batches:
            for key_value, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or key_value != current:
                    close()
                    current, state = key_value, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, learned in parse_formatted(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                    if learned:
                        state[2] += len(said)
                        state[3].update(said.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist(done, schema=kinds)
            done = []
        close()
        yield pa.RecordBatch.from_pylist(done, schema=kinds)

    rows = formatted.repartition(key).sortWithinPartitions(key, "turn", "role", "text").select(
        F.col(key).cast("bigint"), "formatted")
    return rows.mapInArrow(digest, "key bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                                   "formatted_chars bigint").withColumnRenamed("key", key)
