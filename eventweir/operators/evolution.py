"""Evolve table schemas from events in parallel, with the same result as sequential processing.

In ``seq`` order, each event adds the field paths missing from its table. If any of its fields is incompatible
with the schema evolved so far, the event is a conflict and adds no columns.

Columns never change once added, so only the first event of each shape can add any, and a shape that
conflicts once always conflicts. That leaves the conflicting paths to resolve: new paths that shapes request
with different types, modes or letter case.

1. Each conflicting path is claimed by the earliest non-rejected shape that requests it.
2. A shape is rejected if it is incompatible with an earlier shape's claim.
3. If that changes which shapes can claim a path, the steps are repeated.

For example, shape A sends ``x`` as a number, B sends ``x`` and ``y`` as booleans, and C sends ``y`` as a number.
The first iteration rejects B because of A, and C because of B. In the second, B claims nothing, so C gets ``y``.

Rejection depends only on earlier shapes, so the iterations converge to the sequential result. Each iteration
is an aggregation and a join, so a table's shapes are never collected into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    min_by,
    size,
    struct,
    when,
)

from eventweir.functions.shapes import FIELD_ATTRIBUTES, CompatibilityRule, value_fits
from eventweir.operators.conformance import (
    check_shapes,
    distinct_shapes,
    with_processing_time_field,
)
from eventweir.warehouse.scratch import ScratchSpace


@dataclass(frozen=True)
class SchemaEvolution:
    """The result of evolving a catalog.

    ``shapes`` holds the validated shapes, without their fields and with a ``clashes`` conflict flag. ``additions``
    holds the new catalog rows, with the ``added_by`` (a ``seq``) and ``added_at`` of the event that added them.
    ``has_grown`` is true if there are any additions.
    """

    shapes: DataFrame
    additions: DataFrame
    has_grown: bool

    def judge(self, shapes: DataFrame) -> DataFrame:
        """Add the ``clashes`` conflict flag to the original input shapes."""
        return shapes.join(
            self.shapes.select("table_name", "seq", "clashes"), ["table_name", "seq"]
        )

    def catalog_from(self, catalog: DataFrame) -> DataFrame:
        """Return the catalog with the new columns appended."""
        return catalog.select("table_name", *FIELD_ATTRIBUTES).union(
            self.additions.select("table_name", *FIELD_ATTRIBUTES)
        )


def first_seen_shapes(events: DataFrame) -> DataFrame:
    """Return the distinct shapes of routed events as they would be stored, including the processing time field.

    Each shape has the ``seq`` and ``arrived_at`` of its first event.
    """
    first_event_aggs = F.min("seq").alias("seq"), min_by("arrived_at", "seq").alias(
        "arrived_at"
    )
    return with_processing_time_field(distinct_shapes(events, *first_event_aggs))


def evolve_catalog(
    events: DataFrame, catalog: DataFrame, scratch: ScratchSpace
) -> SchemaEvolution:
    """Evolve the catalog from routed events, scanning them once."""
    return evolve_catalog_from_shapes(first_seen_shapes(events), catalog, scratch)


def evolve_catalog_from_shapes(
    shapes: DataFrame,
    catalog: DataFrame,
    scratch: ScratchSpace,
    is_compatible: CompatibilityRule = value_fits,
) -> SchemaEvolution:
    """Evolve the catalog from shapes with ``table_name``, a unique ``seq``, ``arrived_at``, ``fields`` and ``flaw``."""
    checked_shapes = check_shapes(shapes, catalog, is_compatible).withColumn(
        "loses", lit(False)
    )
    shape_states, metrics = scratch.keep_measured(
        checked_shapes, n_wanting=count_if(size("new_fields") > 0)
    )
    has_new_fields = metrics["n_wanting"] > 0
    if has_new_fields:
        shape_states = _resolve_conflicts(shape_states, is_compatible, scratch)
    claims = _earliest_claims(shape_states)
    return SchemaEvolution(
        shapes=shape_states.selectExpr("*", "is_blocked OR loses AS clashes").drop(
            "is_blocked", "loses", "new_fields"
        ),
        additions=claims.selectExpr(
            "table_name",
            "claim.field.*",
            "claim.seq AS added_by",
            "claim.arrived_at AS added_at",
        ),
        has_grown=has_new_fields,
    )


def _resolve_conflicts(
    shape_states: DataFrame, is_compatible: CompatibilityRule, scratch: ScratchSpace
) -> DataFrame:
    """Re-evaluate conflicting claims until the ``loses`` flag converges for every shape."""
    while True:
        conflicts, metrics = scratch.keep_measured(
            _earliest_claims(shape_states).filter("is_disputed"), n_paths=count("*")
        )
        if not metrics["n_paths"]:
            return shape_states
        evaluated, metrics = scratch.keep_measured(
            _evaluate_claims(shape_states, conflicts, is_compatible),
            n_moving=count_if("moves_claims"),
        )
        shape_states = evaluated.drop("moves_claims")
        if not metrics["n_moving"]:
            return shape_states


def _earliest_claims(shape_states: DataFrame) -> DataFrame:
    """Return the earliest non-rejected ``claim`` and an ``is_disputed`` flag for each new path, ignoring case."""
    new_fields = shape_states.withColumn("field", explode("new_fields"))
    claims = new_fields.groupBy(
        "table_name", lower("field.field_path").alias("path_key")
    ).agg(
        F.min(when(~col("loses"), struct("seq", "arrived_at", "field"))).alias("claim"),
        (F.min("field") != F.max("field")).alias("is_disputed"),
    )
    return claims.filter("claim IS NOT NULL")


def _evaluate_claims(
    shape_states: DataFrame, claims: DataFrame, is_compatible: CompatibilityRule
) -> DataFrame:
    """Check every shape against the claims. ``moves_claims`` flags results that may change those claims."""
    passthrough_cols = [
        name for name in shape_states.columns if name not in ("new_fields", "loses")
    ]
    field = col("field")
    claimed_field = col("claim.field")
    matches_claim = (
        claimed_field["field_path"] == field["field_path"]
    ) & is_compatible(field, claimed_field)
    evaluated = (
        shape_states.selectExpr(
            *passthrough_cols, "loses AS had_lost", "explode_outer(new_fields) AS field"
        )
        .withColumn("path_key", lower("field.field_path"))
        .join(claims, ["table_name", "path_key"], "left")
        .groupBy(*passthrough_cols, "had_lost")
        .agg(
            collect_list(field).alias("new_fields"),
            (count_if(expr("claim.seq < seq") & ~matches_claim) > 0).alias("loses"),
            bool_or(expr("claim.seq = seq")).alias("has_claims"),
        )
    )
    return evaluated.selectExpr(
        *passthrough_cols,
        "new_fields",
        "loses",
        "if(loses, has_claims, had_lost) AS moves_claims"
    )
