"""Conversions between table schema representations: flat catalog rows, a field tree, and a Spark type."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from eventweir.functions.trees import PATH_ESCAPES

# Maximum nesting depth of records and arrays that Spark can handle in a column.
MAX_NESTING = 160

RECORD = "RECORD"
MODES = ("NULLABLE", "REQUIRED", "REPEATED")

# Maps each warehouse type other than RECORD to its Spark type.
SCALAR_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
}


class CatalogRow(NamedTuple):
    """Catalog entry for a top-level or nested field. ``field_no`` is its position among its siblings."""

    field_path: str
    field_type: str
    field_mode: str
    field_no: int | None
    description: str | None


@dataclass
class Field:
    """A schema field and its nested fields.

    ``column`` is the physical column name. It differs from ``name`` only when the name would collide with
    another column under Spark's case-insensitive resolution. It is then suffixed with ``~``, which never appears
    in a sanitized name. ``is_folded`` marks a record that exceeds the nesting limit and is stored as a JSON string.
    """

    name: str
    type: str
    mode: str = "NULLABLE"
    description: str | None = None
    children: list[Field] = field(default_factory=list)
    column: str = ""
    is_folded: bool = False

    def __post_init__(self) -> None:
        self.column = self.column or self.name

    @property
    def key(self) -> str:
        """The field's JSON key: its name with path escapes decoded."""
        return re.sub(
            "|".join(PATH_ESCAPES.values()),
            lambda match: chr(int(match[0][1:], 16)),
            self.name,
        )

    @property
    def is_repeated(self) -> bool:
        return self.mode == "REPEATED"

    @property
    def spark_type(self) -> DataType:
        element_type = (
            to_struct_type(self.children)
            if self.type == RECORD
            else SCALAR_TYPES[self.type]
        )
        return ArrayType(element_type) if self.is_repeated else element_type


def to_struct_type(fields: Iterable[Field]) -> StructType:
    """Convert warehouse fields to a Spark struct, storing descriptions as column comments."""
    struct = StructType()
    for f in fields:
        struct.add(
            f.column,
            f.spark_type,
            metadata={"comment": f.description} if f.description else None,
        )
    return struct


def from_struct_type(struct: StructType) -> list[Field]:
    """Convert a Spark struct to warehouse fields."""
    type_names = {spark_type: name for name, spark_type in SCALAR_TYPES.items()}
    fields = []
    for struct_field in struct:
        is_repeated = isinstance(struct_field.dataType, ArrayType)
        element_type = (
            struct_field.dataType.elementType if is_repeated else struct_field.dataType
        )
        children = (
            from_struct_type(element_type)
            if isinstance(element_type, StructType)
            else []
        )
        if not children and element_type not in type_names:
            raise ValueError(f"no warehouse type for {struct_field.simpleString()}")
        field_type = RECORD if children else type_names[element_type]
        mode = "REPEATED" if is_repeated else "NULLABLE"
        fields.append(
            Field(
                struct_field.name,
                field_type,
                mode,
                struct_field.metadata.get("comment"),
                children,
            )
        )
    return fields


def flatten(fields: Sequence[Field], prefix: str = "") -> Iterator[CatalogRow]:
    """Flatten a field tree into catalog rows, yielding parents before their children."""
    for field_no, f in enumerate(fields, 1):
        yield CatalogRow(prefix + f.name, f.type, f.mode, field_no, f.description)
        yield from flatten(f.children, f"{prefix}{f.name}.")


def build_field_tree(
    rows: Iterable[CatalogRow], reserved: Collection[str] = ()
) -> list[Field]:
    """Build a field tree from catalog rows, preserving the input order of siblings.

    ``reserved`` lists top-level column names reserved for the table's internal use. Records with no leaf
    fields are dropped because Parquet cannot store them.
    """
    by_path = {
        row.field_path: Field(
            row.field_path, row.field_type, row.field_mode, row.description
        )
        for row in rows
    }
    record_paths = {path for path, f in by_path.items() if f.type == RECORD}
    top_level: list[Field] = []
    for path, f in by_path.items():
        parent_path = path.rpartition(".")[0]
        while parent_path and parent_path not in record_paths:
            parent_path = parent_path.rpartition(".")[0]
        if parent_path:
            f.name = path[len(parent_path) + 1 :]
            by_path[parent_path].children.append(f)
        else:
            top_level.append(f)
    return _to_storable_fields(top_level, reserved)


def _to_storable_fields(
    fields: list[Field], reserved: Collection[str] = (), nesting: int = 0
) -> list[Field]:
    used_names = {"", *map(str.lower, reserved)}
    for f in fields:
        f.column = f.name
        while f.column.lower() in used_names:
            f.column += "~"
        used_names.add(f.column.lower())
        field_depth = nesting + 1 + f.is_repeated
        if f.type == RECORD and field_depth > MAX_NESTING:
            f.type, f.children, f.is_folded = "STRING", [], True
        f.children = _to_storable_fields(f.children, nesting=field_depth)
    return [f for f in fields if f.type != RECORD or f.children]
