"""Reports on the string, numeric and boolean values of typed events, per table and field path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnull,
    length,
    substring_index,
    when,
    xxhash64,
)

from eventweir.functions import dates
from eventweir.functions.columns import approx_distinct
from eventweir.functions.shapes import COLUMN_KEYS
from eventweir.operators.events import typed_events

_CHANGE_TYPE_SQL = """
    CASE WHEN field_type = 'NUMERIC' AND is_long_fraction THEN 'rounded'
         WHEN field_type = 'DATE' AND is_no_real_day THEN 'day_clamped'
         WHEN field_type = 'STRING' AND NOT is_string THEN 'stored_as_text' END"""


def _explode_values(messages: DataFrame) -> DataFrame:
    return typed_events(messages, "values").select(
        "seq", "table_name", inline("values")
    )


def estimate_cardinalities(messages: DataFrame) -> DataFrame:
    """Return the exact ``n_values`` and the ``approx_distinct`` count per field. Numbers are compared as doubles."""
    is_number = col("kind").isin("integer", "number")
    value_hash = when(is_number, xxhash64(col("text").cast("double"))).otherwise(
        xxhash64("kind", "text")
    )
    values_by_field = _explode_values(messages).groupBy(*COLUMN_KEYS)
    return values_by_field.agg(
        count("*").alias("n_values"),
        approx_distinct(value_hash, bits=12).alias("approx_distinct"),
    )


def find_lossy_conversions(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count values that casting to the column type would alter (``n_values``), with the first occurrence (``first_seq``).

    ``change`` is ``rounded`` (to nine decimal places), ``day_clamped`` (to the end of the month) or ``stored_as_text``.
    """
    text = col("text")
    is_string = col("kind") == "string"
    flags = {
        "is_long_fraction": (col("kind") == "number")
        & (length(substring_index(text, ".", -1)) > 9),
        "is_no_real_day": is_string
        & (length(text) == 10)
        & dates.is_date(text)
        & isnull(text.try_cast("date")),
        "is_string": is_string,
    }
    grouped_values = (
        _explode_values(messages).withColumns(flags).groupBy(*COLUMN_KEYS, *flags)
    )
    return (
        grouped_values.agg(
            count("*").alias("n_values"), F.min("seq").alias("first_seq")
        )
        .join(catalog, COLUMN_KEYS)
        .withColumn("change", expr(_CHANGE_TYPE_SQL))
        .filter("change IS NOT NULL")
        .groupBy(*COLUMN_KEYS, "change")
        .agg(F.sum("n_values").alias("n_values"), F.min("first_seq").alias("first_seq"))
    )
