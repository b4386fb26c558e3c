"""JSON export and value profiling for the typed, nested rows of a table with any schema."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    split,
    struct,
    transform,
)

from eventweir.functions.columns import quoted
from eventweir.warehouse.schema import RECORD, Field

_JSON_OUTPUT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "true",
}

PROFILE_SCHEMA = "field_path string, n_values bigint, number_sum double, min_text string, max_text string"


class LeafField(NamedTuple):
    """A non-record field. ``sql`` selects a row's value or, if ``is_array``, all of its non-null values.

    Tables may have thousands of leaves, and SQL strings are much cheaper to build than that many ``Column`` objects.
    """

    path: str
    type: str
    sql: str
    is_array: bool

    @property
    def n_values(self) -> str:
        """SQL expression that counts this field's non-null values in a row."""
        return (
            f"zeroifnull(array_size({self.sql}))"
            if self.is_array
            else f"int({self.sql} IS NOT NULL)"
        )


def iter_leaf_fields(
    fields: Sequence[Field], parent: LeafField | None = None
) -> Iterator[LeafField]:
    """Recursively yield the leaf fields, flattening arrays nested in arrays of records."""
    for field in fields:
        path = field.name
        sql = quoted(field.column)
        in_array = bool(parent and parent.is_array)
        if parent:
            path = f"{parent.path}.{path}"
            sql = f"{parent.sql}.{sql}"
        if in_array and field.is_repeated:
            sql = f"flatten(array_compact({sql}))"
        leaf = LeafField(path, field.type, sql, in_array or field.is_repeated)
        if field.type == RECORD:
            yield from iter_leaf_fields(field.children, leaf)
        else:
            yield leaf._replace(sql=f"array_compact({sql})") if leaf.is_array else leaf


def leaf_counts(fields: Sequence[Field]) -> Column:
    """Return a map from each leaf path to the row's count of non-null values at that path."""
    leaves = list(iter_leaf_fields(fields))
    counts = expr(f"array({', '.join(leaf.n_values for leaf in leaves)})")
    return map_from_arrays(lit([leaf.path for leaf in leaves]), counts)


def profile_values(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute one ``PROFILE_SCHEMA`` row per leaf in a single pass: its count, and its sum or its min and max."""
    leaves = list(iter_leaf_fields(fields))
    stats = df.selectExpr(f"array({', '.join(map(_profile_sql, leaves))}) AS profiles")
    paths = split(lit("\0".join(leaf.path for leaf in leaves)), "\0")
    profiles = stats.select(
        explode(map_from_arrays(paths, "profiles")).alias("field_path", "profile")
    )
    return profiles.select("field_path", "profile.*")


def _profile_sql(leaf: LeafField) -> str:
    sum_expr = "NULL"
    min_expr = "NULL"
    max_expr = "NULL"
    if leaf.type in ("INTEGER", "NUMERIC"):
        sum_expr = _sum_sql(leaf)
    elif leaf.is_array:
        min_expr = f"min(array_min({leaf.sql}))"
        max_expr = f"max(array_max({leaf.sql}))"
    else:
        min_expr = f"min({leaf.sql})"
        max_expr = f"max({leaf.sql})"
    return f"""struct(
        zeroifnull(sum({leaf.n_values})) AS n_values, double({sum_expr}) AS number_sum,
        string({min_expr}) AS min_text, string({max_expr}) AS max_text)"""


def _sum_sql(leaf: LeafField) -> str:
    """Build the SQL for a leaf's exact sum, falling back to floating point for arrays and on overflow."""
    if not leaf.is_array:
        return f"coalesce(double(try_sum({leaf.sql})), sum(double({leaf.sql})))"
    return f"sum(if({leaf.n_values} > 0, aggregate({leaf.sql}, 0D, (total, item) -> total + item), NULL))"


def to_json(fields: Sequence[Field]) -> Column:
    """Serialize a row's fields to JSON, omitting nulls and empty containers and truncating timestamps to seconds."""
    members = [
        _prune_value(col(quoted(field.column)), field).alias(field.key)
        for field in fields
    ]
    return F.to_json(struct(*members), _JSON_OUTPUT_OPTIONS)


def _prune_value(value: Column, field: Field) -> Column:
    def prune_element(item: Column) -> Column:
        if field.type != RECORD:
            return item
        record = struct(
            *(
                _prune_value(item[child.column], child).alias(child.key)
                for child in field.children
            )
        )
        return _null_unless(
            record,
            lambda pruned: reduce(
                or_, (isnotnull(pruned[child.key]) for child in field.children)
            ),
        )

    if not field.is_repeated:
        return prune_element(value)
    return _null_unless(
        array_compact(transform(value, prune_element)), lambda items: size(items) > 0
    )


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``condition``, otherwise null. Unlike ``when``, this evaluates it only once."""
    return get(F.filter(array(value), condition), 0)
