"""Incremental token counting that avoids re-encoding a whole document after an edit.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. Each text is therefore split
into segments at pre-token boundaries and stored with a segment tree of their character and token counts. An edit looks
up the affected segments in the tree, re-encodes only those, and updates their ancestors' sums.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise, zip_longest
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.llm.tables import pack_row, unpack_row
from timegrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used with the byte-level BPE rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches two characters that always have a pre-token boundary between them, regardless of context.
_SAFE_BOUNDARY = regex.compile(r"\S[ \n]|[\p{L}\p{N}]\p{P}")
# The tokenizer's regex engine uses stack space for each character in a whitespace run, and fails at one million.
_MAX_MATCHED_CHARS = 100_000

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_ARROW_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_ARROW_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "tree": _ARROW_TREE_TYPE, "reencoded_chars": pa.int64()}
)


class SegmentTree(NamedTuple):
    """Sums in heap order: node 1 is the root, node n has children 2n and 2n + 1, and the second half are leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> SegmentTree:
        """Build a tree from per-segment (chars, tokens) counts, padding unused leaves with zeros."""
        capacity = 1 << (len(leaves) - 1).bit_length()
        tree = cls(
            *(
                [0] * capacity + list(sums) + [0] * (capacity - len(sums))
                for sums in zip(*leaves, strict=True)
            )
        )
        for node in range(capacity - 1, 0, -1):
            tree._add_up(node)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and that leaf's start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replaced(
        self, changes: Sequence[tuple[range, list[tuple[int, int]]]]
    ) -> SegmentTree:
        """Replace leaf ranges with new segments in place, or rebuild the tree from the counts if they do not fit."""
        if any(len(new_segments) > len(leaves) for leaves, new_segments in changes):
            nodes = list(zip(self.chars, self.tokens, strict=True))
            for leaves, new_segments in reversed(changes):
                nodes[leaves.start : leaves.stop] = new_segments
            return self.over(
                [leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]]
            )
        for leaves, new_segments in changes:
            for node, sums in zip_longest(leaves, new_segments, fillvalue=(0, 0)):
                self.chars[node], self.tokens[node] = sums
                while node := node // 2:
                    self._add_up(node)
        return self

    def _add_up(self, node: int) -> None:
        for sums in self:
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, segment_chars: int = 256
) -> DataFrame:
    """Add each text's ``n_tokens`` and the segment ``tree`` that ``apply_edits`` uses to update it incrementally.

    Null or empty text has zero tokens, and special token strings are encoded as ordinary text. Counts are exact for
    texts, words and whitespace runs of any length. Rows are processed independently, so duplicate rows produce
    identical results. Output columns overwrite input columns of the same name, and all other columns pass through.

    Args:
        docs: Rows with ``text``.
        vocabulary: Path to a ``.tiktoken`` rank file; defaults to ``DEFAULT_VOCABULARY`` in TOKENIZER_DIR. The file is
            only needed on the driver.
        segment_chars: Minimum segment length, and therefore roughly the number of characters a small edit re-encodes.
    """
    ranks = _broadcast_ranks(docs, vocabulary)

    @F.arrow_udf(_TREE_TYPE)
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segment_counter = _make_segment_counter(ranks.value, segment_chars)
        for texts in batches:
            yield pa.array(
                (
                    SegmentTree.over(segment_counter(text.as_py() or ""))
                    for text in texts
                ),
                _ARROW_TREE_TYPE,
            )

    counted_df = pack_row(docs, tree=build_trees("text")).withColumn(
        "n_tokens", F.expr("bigint(tree.tokens[1])")
    )
    return unpack_row(counted_df, "n_tokens", "tree")


def apply_edits(
    counted_df: DataFrame, vocabulary: str | None = None, segment_chars: int = 256
) -> DataFrame:
    """Apply text edits and update the token counts incrementally, without a shuffle.

    The input must come from ``count_tokens`` or a previous call to this function, using the same vocabulary.

    The ``edits`` column is an array of (``start``, ``end``, ``replacement``), with positions in code points of the
    input text and an exclusive end. Edits are sorted by those fields before being applied. Positions are clamped to the
    text bounds and to the end of the previous edit. A null replacement is a deletion, and edits with a null position
    are ignored. Texts without edits, including null texts, are unchanged and never leave the JVM.

    Returns:
        The rows with updated ``text``, ``n_tokens`` and ``tree``, plus the number of ``reencoded_chars``.
    """
    ranks = _broadcast_ranks(counted_df, vocabulary)

    @F.arrow_udf(f"struct<text: string, tree: {_TREE_TYPE}, reencoded_chars: bigint>")
    def edit_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segment_counter = _make_segment_counter(ranks.value, segment_chars)
        for batch in batches:
            yield pa.array(
                (
                    (
                        _apply_text_edits(segment_counter, **row.as_py())
                        if row.is_valid
                        else None
                    )
                    for row in batch
                ),
                _ARROW_EDIT_RESULT_TYPE,
            )

    edit_input = F.when(
        F.size("edits") > 0,
        F.struct(F.coalesce("text", F.lit("")).alias("text"), "tree", "edits"),
    )
    edited_df = pack_row(counted_df, new=edit_texts(edit_input)).selectExpr(
        "row",
        "nvl(new.text, row.text) AS text",
        "bigint(nvl(new.tree, row.tree).tokens[1]) AS n_tokens",
        "nvl(new.tree, row.tree) AS tree",
        "nvl(new.reencoded_chars, 0) AS reencoded_chars",
    )
    return unpack_row(edited_df, "text", "n_tokens", "tree", "reencoded_chars")


def _broadcast_ranks(docs: DataFrame, vocabulary: str | None) -> Broadcast:
    if not (vocabulary or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass a vocabulary, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}."
        )
    lines = (
        Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return docs.sparkSession.sparkContext.broadcast(ranks)


def _make_segment_counter(
    ranks: dict[bytes, int], segment_chars: int
) -> Callable[[str], list[tuple[int, int]]]:
    """Return a function that splits a text into segments and returns the (chars, tokens) counts of each."""

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "counts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_segment_tokens(segment: str) -> int:
        if len(segment) <= _MAX_MATCHED_CHARS:
            return len(get_encoder(PRE_TOKEN_PATTERN)(segment))
        return sum(
            len(get_encoder("(?s).+")(pre_token[0]))
            for pre_token in regex.finditer(PRE_TOKEN_PATTERN, segment)
        )

    def split_and_count(text: str) -> list[tuple[int, int]]:
        starts = [0]
        while boundary := _SAFE_BOUNDARY.search(text, starts[-1] + segment_chars - 1):
            starts.append(boundary.start() + 1)
        return [
            (end - start, count_segment_tokens(text[start:end]))
            for start, end in pairwise([*starts, len(text)])
        ]

    return split_and_count


def _apply_text_edits(
    segment_counter: Callable[[str], list[tuple[int, int]]],
    text: str,
    tree: dict,
    edits: list[dict | None],
) -> tuple[str, SegmentTree, int]:
    segment_tree = SegmentTree(**tree)
    chunks, changes, prev_region_end = [], [], 0
    for leaves, start, end, region_edits in _find_affected_regions(segment_tree, edits):
        region_chunks, cursor = [], start
        for edit_start, edit_end, replacement in region_edits:
            region_chunks += [text[cursor:edit_start], replacement]
            cursor = edit_end
        chunks += [
            text[prev_region_end:start],
            "".join(region_chunks) + text[cursor:end],
        ]
        changes.append((leaves, segment_counter(chunks[-1])))
        prev_region_end = end
    return (
        "".join(chunks) + text[prev_region_end:],
        segment_tree.replaced(changes),
        sum(map(len, chunks[1::2])),
    )


def _find_affected_regions(
    tree: SegmentTree, edits: list[dict | None]
) -> list[tuple[range, int, int, list]]:
    """Group edits by the leaf ranges they affect, returning (leaves, text start, text end, edits) for each region.

    An edit also affects the character on either side of it, since those determine whether a segment can end there.
    """
    valid_edits = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    regions = []
    cursor = 0
    text_length = tree.chars[1]
    for start, end, replacement in sorted(
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in valid_edits
    ):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        (first_leaf, region_start), (last_leaf, last_leaf_start), region_edits = (
            tree.locate(start - 1),
            tree.locate(cursor),
            [],
        )
        if regions and first_leaf in regions[-1][0]:
            prev_leaves, region_start, _, region_edits = regions.pop()
            first_leaf = prev_leaves.start
        region_edits.append((start, cursor, replacement))
        regions.append(
            (
                range(first_leaf, last_leaf + 1),
                region_start,
                last_leaf_start + tree.chars[last_leaf],
                region_edits,
            )
        )
    return regions
