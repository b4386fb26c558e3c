"""Apply schema evolution to a stored catalog that other jobs may be updating concurrently."""

import logging

from pyspark.sql import DataFrame

from eventweir.functions.shapes import CompatibilityRule, value_fits
from eventweir.operators.evolution import SchemaEvolution, evolve_catalog_from_shapes
from eventweir.warehouse.catalog import Catalog
from eventweir.warehouse.scratch import ScratchSpace

log = logging.getLogger(__name__)


def evolve_catalog(
    catalog: Catalog,
    shapes: DataFrame,
    load_id: str,
    scratch: ScratchSpace,
    fits: CompatibilityRule = value_fits,
    label: str = "added_by",
) -> SchemaEvolution:
    """Add the tables and columns that a load's shapes require. Writes nothing if there are no additions.

    A rerun starts from the catalog revision that the load first saw, so it makes the same decisions. If
    another job commits first, the load retries against the updated catalog.
    """
    while True:
        revision = catalog.revision_for(load_id)
        evolution = evolve_catalog_from_shapes(
            shapes, catalog.fields(before=revision), scratch, fits
        )
        if not evolution.has_grown or catalog.add(
            evolution.additions, load_id, revision, label
        ):
            return evolution
        log.info(
            "another job has changed the catalog, so load %s is checked again", load_id
        )
