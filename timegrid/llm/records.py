"""Column expressions for accessing nested fields by path, in both typed columns and parsed JSON (variants)."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

# Characters escaped in field names so that a name cannot be mistaken for a nested path.
_PATH_SPECIAL_CHARS = r"[.\[\\]"


@dataclass(frozen=True)
class Node:
    """A nested value and its data type. Structs and arrays are accessed without conversion, so they can be any size."""

    value: Column
    kind: DataType = VariantType()

    @classmethod
    def of(cls, value: Column, data_type: DataType) -> Node:
        """Wrap a typed column. Maps are converted to variants because their keys are not part of the schema."""
        return (
            cls(F.to_variant_object(value))
            if isinstance(data_type, MapType)
            else cls(value, data_type)
        )

    def at(self, path: str) -> Node:
        """Return the node at a dot-separated path. Its value is null if the path does not exist."""
        return reduce(Node._field, filter(None, path.split(".")), self)

    def each(self, func: Callable[[Node], Column]) -> Column:
        """Apply ``func`` to each array element. Return null if the value is not an array."""
        if isinstance(self.kind, ArrayType):
            return F.transform(
                self.value,
                lambda element: func(Node.of(element, self.kind.elementType)),
            )
        elements = (
            self.value if isinstance(self.kind, VariantType) else F.lit(None)
        ).try_cast("array<variant>")
        return F.transform(elements, lambda element: func(Node(element)))

    def text(self) -> Column:
        """Cast the value to a string. Return null for arrays and structs."""
        if isinstance(self.kind, VariantType):
            return F.when(
                self.value.try_cast("array<variant>").isNull(),
                self.value.try_cast("string"),
            )
        return (
            F.lit(None) if isinstance(self.kind, ArrayType | StructType) else self.value
        ).cast("string")

    def field_paths(self, depth: int) -> Column:
        """Return the sorted, distinct paths of non-null values, expanding objects and arrays up to ``depth`` levels."""
        return F.sort_array(F.array_distinct(F.array_compact(self._paths(None, depth))))

    def _field(self, name: str) -> Node:
        if isinstance(self.kind, VariantType):
            return Node(F.try_variant_get(self.value, f"$.{name}", "variant"))
        if isinstance(self.kind, StructType) and name in self.kind.names:
            return Node.of(self.value[name], self.kind[name].dataType)
        return Node(F.lit(None).cast("variant"))

    def _paths(self, path: str | None, depth: int) -> Column:
        if isinstance(self.kind, VariantType):
            return _variant_paths(self.value, path, depth)
        if depth and isinstance(self.kind, StructType):
            prefix = f"{path}." if path else ""
            child_paths = {
                name: prefix + re.sub(_PATH_SPECIAL_CHARS, r"\\\g<0>", name)
                for name in self.kind.names
            }
            return F.concat(
                F.array(),
                *(
                    self._field(name)._paths(child_paths[name], depth - 1)
                    for name in child_paths
                ),
            )
        if depth and isinstance(self.kind, ArrayType):
            return F.coalesce(
                F.flatten(
                    self.each(lambda node: node._paths(f"{path or ''}[]", depth - 1))
                ),
                F.array(),
            )
        return F.array(F.when(self.value.isNotNull(), F.lit(path).cast("string")))


def _variant_paths(root: Column, path: str | None, depth: int) -> Column:
    def build_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand(parent: Column) -> Column:
        def entry_to_node(entry: Column) -> Column:
            name = F.regexp_replace(entry["key"], _PATH_SPECIAL_CHARS, r"\\$0")
            return build_node(F.concat_ws(".", parent["path"], name), entry["value"])

        elements_path = F.concat_ws("", parent["path"], F.lit("[]"))
        return F.coalesce(
            F.transform(
                F.map_entries(parent["value"].try_cast("map<string, variant>")),
                entry_to_node,
            ),
            F.transform(
                parent["value"].try_cast("array<variant>"),
                lambda element: build_node(elements_path, element),
            ),
            F.array(parent),
        )

    initial = F.array(build_node(F.lit(path).cast("string"), root))
    leaves = F.aggregate(
        F.array_repeat(F.lit(0), depth),
        initial,
        lambda nodes, _: F.flatten(F.transform(nodes, expand)),
    )
    return F.filter(
        leaves,
        lambda leaf: leaf["value"].isNotNull() & ~F.is_variant_null(leaf["value"]),
    )["path"]
