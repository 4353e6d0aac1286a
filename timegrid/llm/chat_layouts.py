"""Normalize chat records with mixed layouts into canonical turns by fingerprinting their nested field paths.

A layout declares the paths of a record's roles and texts. Each record's paths are hashed, and a lookup on that hash
selects the layout to apply. Everything is a column expression, so no shuffle or schema inference pass is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from timegrid.llm.arrays import let
from timegrid.llm.records import Node
from timegrid.llm.tables import pack_row, unpack_row

# Spark's JSON parser rejects strings longer than this many characters.
_MAX_JSON_STRING_LENGTH = 20_000_000


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed ``role``, built from the texts at ``paths``. Omitted if the record has none."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Node) -> Column:
        """Return an array containing this turn, or an empty array if it is absent."""
        turn = _turn_struct(F.lit(self.role), _extract_text(record, self.paths))
        return F.filter(F.array(turn), lambda candidate: candidate["text"].isNotNull())


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``. ``role`` and ``texts`` are paths relative to an element."""

    path: str
    role: str
    texts: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The role and text paths, relative to the record root."""
        return tuple(f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts))

    def turns(self, record: Node) -> Column:
        """Return the array of turns extracted from ``record``."""

        def to_turn(element: Node) -> Column:
            role = element.at(self.role).text()
            canonical_role = F.coalesce(
                _map_lookup(self.aliases, role), role, F.lit("")
            )
            return _turn_struct(
                canonical_role,
                F.coalesce(_extract_text(element, self.texts), F.lit("")),
            )

        return record.at(self.path).each(to_turn)


@dataclass(frozen=True)
class Layout:
    """A chat record layout: its ordered ``parts`` and the subset of their paths that is ``required``.

    In a path, ``.`` accesses an object's field and ``[]`` the elements of an array.
    """

    name: str
    parts: tuple[Turn | TurnList, ...]
    required: tuple[str, ...]

    @property
    def paths(self) -> set[str]:
        """All paths that the layout reads."""
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> list[str]:
        """Return the hash of every set of paths that a record with this layout can have."""
        optional = sorted(self.paths - set(self.required))
        subsets = chain.from_iterable(
            combinations(optional, size) for size in range(len(optional) + 1)
        )
        return [
            hashlib.sha256(
                "\n".join(sorted([*self.required, *subset])).encode()
            ).hexdigest()
            for subset in subsets
        ]


_SYSTEM_TURN = Turn("system", ("system",))
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}


def _single_turn_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (_SYSTEM_TURN, Turn("user", prompt_paths), Turn("assistant", (response_path,))),
        (prompt_paths[0], response_path),
    )


def _multi_turn_layout(name: str, turns: TurnList) -> Layout:
    return Layout(name, (_SYSTEM_TURN, turns), turns.paths[:1])


LAYOUTS = (
    _multi_turn_layout(
        "messages", TurnList("messages", "role", ("content", "content[].text"))
    ),
    _multi_turn_layout(
        "speakers", TurnList("conversations", "from", ("value",), _ROLE_ALIASES)
    ),
    _multi_turn_layout(
        "parts", TurnList("contents", "role", ("parts[].text",), _ROLE_ALIASES)
    ),
    _multi_turn_layout(
        "dialog",
        TurnList("dialog.turns", "speaker.role", ("utterance",), _ROLE_ALIASES),
    ),
    _single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_response", ("instruction", "context"), "response"),
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question", "context"), "answer"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert the ``record`` column into a ``turns`` array of (``role``, ``text``) structs.

    A record can be a struct of any size, a variant, or a JSON string. Its ``fingerprint`` hashes only the
    ``field_paths`` that some layout reads, so metadata and field order do not matter; null fields count as missing.
    Within a turn list, a missing role or text becomes empty. Multiple texts in one turn are joined by a blank line.

    When ``layout`` and ``turns`` are null, ``problem`` gives the reason: 'too_large' for a JSON string of over 20
    million characters that Spark cannot parse, which must be passed as a struct instead; 'unreadable' for a null or
    any other invalid JSON; otherwise 'unknown_layout'. Group the latter by ``field_paths`` to find missing layouts.
    Rows are processed independently. Added columns overwrite any with the same name, and all others pass through.
    """
    fingerprint_pairs = [
        (fingerprint, layout.name)
        for layout in layouts
        for fingerprint in layout.fingerprints()
    ]
    if len(dict(fingerprint_pairs)) < len(fingerprint_pairs):
        raise ValueError("Two layouts claim the same set of fields.")
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    record_type = records.select("record").schema[0].dataType
    is_json = isinstance(record_type, StringType)
    record = Node.of(F.col("parsed"), VariantType() if is_json else record_type)

    def extract_turns(layout: Layout) -> Column:
        return F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.turns(record) for part in layout.parts)),
        )

    present_paths = F.filter(
        F.lit(known_paths), lambda path: F.array_contains("field_paths", path)
    )
    problem = (
        F.when(F.isnotnull("layout"), None)
        .when(F.isnotnull("parsed"), "unknown_layout")
        .when(
            (
                F.length("row.record") > _MAX_JSON_STRING_LENGTH
                if is_json
                else F.lit(False)
            ),
            "too_large",
        )
        .otherwise("unreadable")
    )
    packed_df = (
        pack_row(
            records, parsed=F.try_parse_json("record") if is_json else F.col("record")
        )
        .withColumn("field_paths", record.field_paths(max_depth))
        .withColumn("fingerprint", F.sha2(F.array_join(present_paths, "\n"), 256))
        .withColumn(
            "layout", _map_lookup(dict(fingerprint_pairs), F.col("fingerprint"))
        )
        .withColumns(
            {"turns": F.coalesce(*map(extract_turns, layouts)), "problem": problem}
        )
    )
    return unpack_row(
        packed_df, "field_paths", "fingerprint", "layout", "turns", "problem"
    )


def collect_messages(turns_df: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``messages`` array per conversation.

    Messages are sorted by turn, nulls last, with ties broken by role and text. A null role or text becomes empty,
    duplicate rows are kept, and rows with a null id form one conversation. ``struct(messages)`` is a valid ``record``.
    Each conversation becomes one training example, so it must fit in a single row.
    """
    sort_struct_sql = "(turn IS NULL AS is_last, turn, (nvl(role, '') AS role, nvl(text, '') AS content) AS message)"
    return turns_df.groupBy("conv_id").agg(
        F.expr(f"sort_array(collect_list({sort_struct_sql})).message AS messages")
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(map_col.cast("map<string, string>"), key)


def _extract_strings(node: Node, path: str) -> Column:
    """Return all scalar values at ``path`` as an array of strings."""
    array_path, array_marker, subpath = path.partition("[]")
    if array_marker:
        return F.coalesce(
            F.flatten(
                node.at(array_path).each(
                    lambda element: _extract_strings(element, subpath)
                )
            ),
            F.array(),
        )
    return F.array_compact(F.array(node.at(path).text()))


def _extract_text(node: Node, paths: Sequence[str]) -> Column:
    """Join the non-empty texts at ``paths`` with blank lines, or return null if no path has a value."""
    texts = F.concat(*(_extract_strings(node, path) for path in paths))
    return let(
        texts,
        lambda values: F.when(
            F.size(values) > 0, F.array_join(F.array_remove(values, ""), "\n\n")
        ),
    )
