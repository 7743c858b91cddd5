"""Layouts: the declared schema of a feed's records.

A layout is a Spark schema that follows the naming rules of Spark's XML source: ``_a`` is the
attribute ``a``, ``_VALUE`` is an element's own text, and an array is a repeated element. A *path*
is a dot-separated sequence of field names, such as ``OrderItems.Item._Quantity``.

In a layout file, an object declares a struct, a single-item list an array, and a string a data
type: ``{"row_tag": "Order", "fields": {"_OrderID": "bigint", "Tags": {"Tag": ["string"]}}}``. To
disambiguate names, ``@VALUE`` explicitly declares an attribute and ``/_x`` an element; their fields
are still named ``_VALUE`` and ``_x``, with an underscore appended on collision. A top-level string
field ``#rest`` captures all values not read by another field, as a JSON object.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from treemill.plans.names import make_unique_names

ATTRIBUTE_PREFIX = "_"
VALUE_FIELD = "_VALUE"
REST_FIELD = "#rest"
OWN_TEXT = "#text"

# Metadata key that stores a field's declared name when it differs from the Spark field name.
_DECLARED_AS = "declared_as"

Names = tuple[str, ...]

# Supported scalar types, in addition to decimal(precision,scale).
_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}
_MAX_DECIMAL_DIGITS = 38


class LayoutError(ValueError):
    """Raised when a layout is missing or invalid."""


def parse_type_name(name: str) -> DataType | None:
    """Return the type with a name such as ``date`` or ``decimal(18,2)``, if values may have it."""
    if decimal_match := re.fullmatch(r"decimal\(([1-9][0-9]?), ?([0-9]+)\)", name):
        precision, scale = map(int, decimal_match.groups())
        return (
            DecimalType(precision, scale)
            if scale <= precision <= _MAX_DECIMAL_DIGITS
            else None
        )
    return _TYPES.get(name)


def get_xpath_step(field: StructField) -> str:
    """Return a field's XPath step: an element name, ``@attribute``, or ``#text``."""
    declared = field.metadata.get(_DECLARED_AS, field.name)
    if declared == VALUE_FIELD:
        return OWN_TEXT
    if declared.startswith(ATTRIBUTE_PREFIX):
        return "@" + declared.removeprefix(ATTRIBUTE_PREFIX)
    return declared.removeprefix("/")


def declared_name(step: str) -> str:
    """Convert an XPath step (``name`` or ``@name``) to its name in a layout declaration."""
    if step.startswith(ATTRIBUTE_PREFIX):
        return f"/{step}"
    name = step.replace("@", ATTRIBUTE_PREFIX)
    return step if name == VALUE_FIELD else name


class Field(NamedTuple):
    """A field in a nested schema."""

    names: Names
    data_type: DataType
    """The field's data type, or its element type if it is an array."""
    lists: tuple[Names, ...]
    """Paths of the enclosing arrays, outermost first, including this field if it is an array."""
    step: str
    """The field's XPath step, as returned by :func:`get_xpath_step`."""

    @property
    def path(self) -> str:
        return ".".join(self.names)

    @property
    def is_leaf(self) -> bool:
        return not isinstance(self.data_type, StructType)


def iter_fields(schema: StructType, parent: Field | None = None) -> Iterator[Field]:
    """Recursively yield all fields of a schema, parents before their children."""
    for child in schema:
        names = (*(parent.names if parent else ()), child.name)
        array_paths = parent.lists if parent else ()
        if isinstance(child.dataType, ArrayType):
            field = Field(
                names,
                child.dataType.elementType,
                (*array_paths, names),
                get_xpath_step(child),
            )
        else:
            field = Field(names, child.dataType, array_paths, get_xpath_step(child))
        yield field
        if not field.is_leaf:
            yield from iter_fields(field.data_type, field)


def enclosing_list_paths(fields: Iterable[Field]) -> tuple[Names, ...] | None:
    """Return the fields' enclosing array paths, outermost first, or None if the paths diverge."""
    chains = [field.lists for field in fields]
    deepest = max(chains, key=len, default=())
    return deepest if all(chain == deepest[: len(chain)] for chain in chains) else None


@dataclass(frozen=True)
class Layout:
    """The row tag of an XML record and the schema used to parse it."""

    row_tag: str
    schema: StructType

    @classmethod
    def of(cls, row_tag: str, fields: dict) -> Layout:
        """Build a layout using dictionaries for structs and single-item lists for arrays."""
        return cls(row_tag, _parse_data_type(fields))

    @classmethod
    def from_json(cls, layout_json: str) -> Layout:
        """Deserialize a layout from JSON."""
        try:
            payload = json.loads(layout_json)
            return cls.of(payload["row_tag"], {**payload["fields"]})
        except (json.JSONDecodeError, KeyError, TypeError) as error:
            raise LayoutError(
                "a layout is a JSON object with row_tag and fields"
            ) from error

    def to_json(self) -> str:
        """Serialize the layout to JSON."""
        payload = {"row_tag": self.row_tag, "fields": _to_declaration(self.schema)}
        return json.dumps(payload, indent=2, ensure_ascii=False)

    def leaves(self) -> dict[str, Field]:
        """Return the leaf fields, keyed by path."""
        return {
            field.path: field for field in iter_fields(self.schema) if field.is_leaf
        }

    def paths(self) -> list[str]:
        """Return the paths of all elements and attributes, excluding ``_VALUE`` fields."""
        return [
            field.path
            for field in iter_fields(self.schema)
            if field.names[-1] != VALUE_FIELD
        ]

    def xpaths(self) -> frozenset[str]:
        """Return unambiguous XPaths for all elements and attributes, e.g. ``/Price/@Currency``."""
        return frozenset(_iter_xpaths(self.schema, ""))

    def with_text_fields(self, paths: Iterable[str]) -> Layout:
        """Return a layout with any missing paths added as string fields."""
        fields = _to_declaration(self.schema)
        existing_leaves = self.leaves()
        for *parents, name in (
            path.split(".") for path in paths if path not in existing_leaves
        ):
            node = fields
            for parent in parents:
                node = node.setdefault(parent, {})
                node = node[0] if isinstance(node, list) else node
                if not isinstance(node, dict):
                    raise LayoutError(
                        f"{parent} is declared as a plain value, and has no fields"
                    )
            node.setdefault(name, "string")
        return Layout.of(self.row_tag, fields)

    def nesting(self) -> frozenset[tuple[str, str]]:
        """Return the (parent element name, field name) pairs in the schema."""
        return frozenset(
            (self.row_tag, *field.names)[-2:] for field in iter_fields(self.schema)
        )

    def select(self, *paths: str) -> Layout:
        """Prune the schema to the given paths and their descendants, which speeds up parsing."""
        return Layout(self.row_tag, _prune_type(self.schema, "", set(paths)))

    def as_text(self) -> Layout:
        """Return the same layout with every leaf field typed as a string."""
        return Layout(self.row_tag, _to_string_types(self.schema))


def _parse_data_type(declaration: dict | list | str | DataType) -> DataType:
    match declaration:
        case dict():
            return StructType([_parse_field(name, declaration) for name in declaration])
        case [element] if not isinstance(element, list):
            return ArrayType(_parse_data_type(element))
        case str() if parse_type_name(declaration):
            return parse_type_name(declaration)
        case DataType():
            return declaration
    raise LayoutError(f"{declaration!r} is no type, structure or list of one of those")


def _parse_field(declared: str, siblings: dict) -> StructField:
    data_type = _parse_data_type(siblings[declared])
    if not declared.startswith(("@", "/")):
        return StructField(declared, data_type)
    explicit_names = [name for name in siblings if name.startswith(("@", "/"))]
    field_names = (
        name.replace("@", ATTRIBUTE_PREFIX).removeprefix("/") for name in explicit_names
    )
    name = make_unique_names(field_names, siblings, exact=True)[
        explicit_names.index(declared)
    ]
    return StructField(name, data_type, metadata={_DECLARED_AS: declared})


def _iter_xpaths(data_type: DataType, parent_xpath: str) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    for field in data_type if isinstance(data_type, StructType) else ():
        if get_xpath_step(field) not in (OWN_TEXT, REST_FIELD):
            yield (xpath := f"{parent_xpath}/{get_xpath_step(field)}")
            yield from _iter_xpaths(field.dataType, xpath)


def _to_declaration(data_type: DataType) -> dict | list | str:
    if isinstance(data_type, StructType):
        return {
            f.metadata.get(_DECLARED_AS, f.name): _to_declaration(f.dataType)
            for f in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_to_declaration(data_type.elementType)]
    return data_type.simpleString()


def _prune_type(data_type: DataType, prefix: str, paths: set[str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, prefix, paths))
    if not isinstance(data_type, StructType):
        return data_type
    pruned = StructType()
    for field in data_type:
        child_prefix = f"{prefix}{field.name}."
        if prefix + field.name in paths:
            pruned.add(field)
        elif any(path.startswith(child_prefix) for path in paths):
            pruned.add(
                field.name,
                _prune_type(field.dataType, child_prefix, paths),
                metadata=field.metadata,
            )
    return pruned


def _to_string_types(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_types(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = (
            StructField(f.name, _to_string_types(f.dataType), metadata=f.metadata)
            for f in data_type
        )
        return StructType(list(fields))
    return StringType()
