"""Normalise chat records of different layouts into canonical turns, using only Spark SQL functions.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. It selects
the `Layout` that declares the role and text fields, so a new source only needs a declaration.
Paths that no layout references, such as ids and ratings, are excluded from the fingerprint. A record
that mixes several layouts is fingerprinted again against each layout's paths; the first match wins.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from wickline.llm.expressions import compute_once, map_lookup, with_struct_fields

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Maps the role aliases used in public chat datasets to the three canonical roles.
ROLE_NAMES = {
    **dict.fromkeys(("system", "developer"), SYSTEM),
    **dict.fromkeys(("user", "human", "prompter"), USER),
    **dict.fromkeys(("assistant", "bot", "gpt", "model"), ASSISTANT),
}

TOOL_CALL_TAGS = ("<tool_calls>", "</tool_calls>")

_FINGERPRINT_DIGITS = 16
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str((1 << 31) - 1)}

# Matches a JSON string. Keys are captured in full; for values, only the quotes are captured.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_VALUE = rf'("{_STRING_BODY}"(?=\s*+:))|("){_STRING_BODY}(")'


def _get_json_field(
    document: Column, path: str, data_type: DataType = StringType()
) -> Column:
    """Extract a field from a JSON object, or null on a type mismatch. Any field can be read as a string."""
    names = path.split(".")
    schema = reduce(
        lambda inner, name: StructType().add(name, inner), reversed(names), data_type
    )
    return reduce(
        getitem, names, F.from_json(document, schema, _UNLIMITED_STRING_OPTIONS)
    )


def _make_turn(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(value, F.lit("")) for value in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class SingleTurn:
    """Maps a field to one turn with a fixed role. A non-empty `extra` field is appended after a blank line.

    An `optional` turn is omitted when its field is missing or empty.
    """

    role: str
    field: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> tuple[list[str], list[str]]:
        """Return the required and optional field paths."""
        extra = [self.extra] if self.extra else []
        return ([], [self.field, *extra]) if self.optional else ([self.field], extra)

    def turns(self, record: Column) -> Column:
        text = _get_json_field(record, self.field)
        if self.extra:
            extra = _get_json_field(record, self.extra)
            text = F.concat_ws("\n\n", text, F.when(extra != "", extra))
        turns = F.array(_make_turn(F.lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class TurnList:
    """Maps each array element to a turn. Its text may be a list of parts with a `part` field.

    A non-empty `calls` field is appended to the text as JSON, wrapped in `TOOL_CALL_TAGS`.
    """

    array: str
    role: str
    text: str
    part: str | None = None
    calls: str | None = None

    def paths(self) -> tuple[list[str], list[str]]:
        role_path = f"{self.array}[].{self.role}"
        text_path = f"{self.array}[].{self.text}"
        return [role_path, text_path], (
            [f"{text_path}[].{self.part}"] if self.part else []
        )

    def turns(self, record: Column) -> Column:
        def parse_turn(element: Column) -> Column:
            text = _get_json_field(element, self.text)
            if self.part:
                parts = _get_json_field(
                    element, self.text, ArrayType(StructType().add(self.part, "string"))
                )
                joined = F.when(
                    text.startswith("["), F.array_join(parts[self.part], "\n")
                )
                text = F.coalesce(joined, text)
            if self.calls:
                calls = F.when(
                    element.contains(self.calls), _get_json_field(element, self.calls)
                )
                open_tag, close_tag = map(F.lit, TOOL_CALL_TAGS)
                tagged_calls = F.concat(
                    open_tag, F.nullif(calls, F.lit("[]")), close_tag
                )
                text = F.concat_ws("", text, tagged_calls)
            return _make_turn(_get_json_field(element, self.role), text)

        return F.transform(
            _get_json_field(record, self.array, ArrayType(StringType())), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format, declared as an ordered sequence of turn sources."""

    name: str
    sources: tuple[SingleTurn | TurnList, ...]

    def shapes(self) -> Iterator[set[str]]:
        """Yield every set of field paths that a record with this layout can have."""
        required = [path for source in self.sources for path in source.paths()[0]]
        optional = [path for source in self.sources for path in source.paths()[1]]
        for count in range(len(optional) + 1):
            for present in combinations(optional, count):
                yield _with_parent_paths([*required, *present])


_SYSTEM_PROMPT = SingleTurn(SYSTEM, "system", optional=True)

LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_PROMPT, TurnList("messages", "role", "content", "text", "tool_calls")),
    ),
    Layout(
        "conversations", (_SYSTEM_PROMPT, TurnList("conversations", "from", "value"))
    ),
    Layout("dialogue", (TurnList("dialogue.turns", "speaker", "utterance"),)),
    Layout(
        "instruction_output",
        (
            _SYSTEM_PROMPT,
            SingleTurn(USER, "instruction", "input"),
            SingleTurn(ASSISTANT, "output"),
        ),
    ),
    Layout(
        "instruction_response",
        (
            _SYSTEM_PROMPT,
            SingleTurn(USER, "instruction", "context"),
            SingleTurn(ASSISTANT, "response"),
        ),
    ),
    Layout(
        "prompt_completion",
        (
            _SYSTEM_PROMPT,
            SingleTurn(USER, "prompt"),
            SingleTurn(ASSISTANT, "completion"),
        ),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM_PROMPT, SingleTurn(USER, "prompt"), SingleTurn(ASSISTANT, "response")),
    ),
    Layout(
        "question_answer",
        (
            _SYSTEM_PROMPT,
            SingleTurn(USER, "question", "context"),
            SingleTurn(ASSISTANT, "answer"),
        ),
    ),
)


def with_turns(
    records: DataFrame,
    column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    role_names: Mapping[str, str] = ROLE_NAMES,
) -> DataFrame:
    """Add each record's `fingerprint`, `layout` name, and `turns` as (role, text) structs.

    `column` holds a JSON string, or a struct whose null fields are treated as missing. Roles whose
    lowercase form is in `role_names` are mapped, and a null role or text becomes an empty string.
    Records that are null, are invalid JSON, or match no layout are kept, with null layout and turns.

    Text length is unlimited and no shuffle is needed. Returns one row per input row, so duplicates
    are preserved and empty input gives empty output. Existing output columns are overwritten.
    """
    layout_index, known_paths = _index_layouts(layouts)
    is_string = isinstance(records.schema[column].dataType, StringType)
    document = F.col(column) if is_string else F.to_json(column)
    depth = max(path.count(".") for path in known_paths) + 1

    def normalise_role(turn: Column) -> Column:
        return _make_turn(
            F.coalesce(map_lookup(role_names, F.lower(turn.role)), turn.role), turn.text
        )

    def convert_record(record: Column) -> Column:
        def detect_layout(paths: Column) -> Column:
            fingerprint = _fingerprint(paths, known_paths)
            per_layout_indexes = (_index_layouts([layout]) for layout in layouts)
            fallbacks = (
                map_lookup(index, _fingerprint(paths, known))
                for index, known in per_layout_indexes
            )
            name = F.coalesce(map_lookup(layout_index, fingerprint), *fallbacks)
            return F.struct(fingerprint.alias("fingerprint"), name.alias("layout"))

        def add_turns(detected: Column) -> Column:
            name = detected.layout
            branches = (
                F.when(
                    name == layout.name,
                    F.concat(*(s.turns(record) for s in layout.sources)),
                )
                for layout in layouts
            )
            return detected.withField(
                "turns", F.transform(F.coalesce(*branches), normalise_role)
            )

        return compute_once(
            compute_once(field_paths(record, depth), detect_layout), add_turns
        )

    return with_struct_fields(records, compute_once(document, convert_record))


def layout_report(chats: DataFrame) -> DataFrame:
    """Count the output of `with_turns` by fingerprint, to find schemas with no matching layout."""
    return chats.groupBy("fingerprint", "layout").agg(F.count("*").alias("records"))


def field_paths(document: Column, depth: int) -> Column:
    """Return the distinct field paths of a JSON object, up to `depth` levels deep."""
    # Variants have a size limit, so blank out string values first. They do not affect the paths.
    return _paths(
        F.try_parse_json(F.regexp_replace(document, _KEY_OR_VALUE, "$1$2$3")), depth
    )


def _fingerprint(paths: Column, known_paths: set[str]) -> Column:
    matched_paths = F.sort_array(F.array_intersect(paths, F.lit(sorted(known_paths))))
    return F.substring(
        F.sha2(F.array_join(matched_paths, "\n"), 256), 1, _FINGERPRINT_DIGITS
    )


def _paths(value: Column, depth: int) -> Column:
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))

    def get_child_paths(entry: Column, child: Column, separator: str) -> Column:
        paths = _paths(child, depth - 1)
        return F.transform(
            paths, lambda path: F.concat(entry.key, F.lit(separator), path)
        )

    def get_entry_paths(entry: Column) -> Column:
        if depth == 1:
            return F.array(entry.key)
        elements = F.try_variant_get(entry.value, "$", "array<variant>")
        array_paths = F.flatten(
            F.transform(
                elements, lambda element: get_child_paths(entry, element, "[].")
            )
        )
        return F.array_append(
            F.coalesce(array_paths, get_child_paths(entry, entry.value, ".")), entry.key
        )

    distinct_paths = F.array_distinct(F.flatten(F.transform(entries, get_entry_paths)))
    return F.coalesce(distinct_paths, F.array().cast("array<string>"))


def _with_parent_paths(paths: Iterable[str]) -> set[str]:
    return {
        path[: boundary.start()]
        for path in paths
        for boundary in re.finditer(r"(\[\])?\.|$", path)
    }


def _index_layouts(layouts: Sequence[Layout]) -> tuple[dict[str, str], set[str]]:
    """Return a mapping from fingerprint to layout name, and all paths used in the fingerprints."""
    layout_index, known_paths = {}, set()
    for layout in layouts:
        for shape in layout.shapes():
            digest = hashlib.sha256("\n".join(sorted(shape)).encode()).hexdigest()
            registered_name = layout_index.setdefault(
                digest[:_FINGERPRINT_DIGITS], layout.name
            )
            if registered_name != layout.name:
                raise ValueError(
                    f"{registered_name} and {layout.name} both claim {sorted(shape)}"
                )
            known_paths |= shape
    return layout_index, known_paths
