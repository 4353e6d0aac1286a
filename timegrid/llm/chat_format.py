"""Render conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.llm.arrays import running, extract_spans
from timegrid.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from timegrid.llm.tables import pack_row, unpack_row


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped by inserting a backslash after every backslash, and after the first character of every
    marker and ``reserved`` string. This prevents text from injecting a turn or a tokenizer's special token, and
    removing the inserted backslashes restores the original.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and first ones found in none later."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped inside a turn."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape the control strings and backslashes in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns (``role``, ``text``)."""

        def parse_turn(segment: Column) -> Column:
            role = F.substr(
                F.substring_index(segment, self.text_start, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(segment, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span in ``loss_spans``."""
        return F.transform(
            extract_spans(formatted, loss_spans), lambda text: self.unescape(text)
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Apply the chat template to the records in the ``record`` column, which may have mixed layouts.

    Returns the columns of ``normalize_turns``, which also documents how malformed records are handled, plus the
    ``formatted`` text and its ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each text from a
    trained role. Both are null if no layout matches. Empty text gives an empty span, and long text is never truncated.
    """

    def escape_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.turn_start),
            template.escape(turn["role"]),
            F.lit(template.text_start),
        )
        is_trained = turn["role"].isin(*template.trained_roles)
        return F.struct(
            header.alias("opening"),
            template.escape(turn["text"]).alias("text"),
            is_trained.alias("trained"),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["opening"], turn["text"], F.lit(template.turn_end))

    def build_loss_span(turn: Column, offset: Column) -> Column:
        start = offset + F.length(turn["opening"])
        return F.when(
            turn["trained"],
            F.struct(
                start.alias("start"), (start + F.length(turn["text"])).alias("end")
            ),
        )

    offsets = running(F.transform("pieces", lambda turn: F.length(render_turn(turn))))
    packed_df = pack_row(
        normalize_turns(records, layouts), pieces=F.transform("turns", escape_turn)
    ).withColumns(
        {
            "formatted": F.array_join(F.transform("pieces", render_turn), ""),
            "loss_spans": F.array_compact(
                F.zip_with("pieces", offsets, build_loss_span)
            ),
        }
    )
    return unpack_row(packed_df, "formatted", "loss_spans")
