"""Reports on message routing and arrival delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    count_if,
    date_diff,
    min_by,
    struct,
    to_date,
)

from eventweir.functions.dates import millis_between
from eventweir.operators.events import typed_events
from eventweir.warehouse.scratch import ScratchSpace

# Quantiles to report, and an accuracy that keeps their rank error within 0.05%.
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_ACCURACY = 2000


def find_table_name_collisions(messages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return source and type variants that map to the same table, flagging the most frequent with ``is_main``."""
    variants = scratch.keep(
        typed_events(messages)
        .withColumns(
            {
                "source_text": col("envelope.Source.text"),
                "type_text": col("envelope.Type.text"),
            }
        )
        .groupBy("table_name", "source_text", "type_text")
        .agg(count("*").alias("n_events"), F.min("seq").alias("first_seq"))
    )
    main_variant_seq = min_by("first_seq", struct(-col("n_events"), "first_seq"))
    table_stats = variants.groupBy("table_name").agg(
        count("*").alias("n_spellings"), main_variant_seq.alias("main")
    )
    return (
        variants.join(table_stats.filter("n_spellings > 1"), "table_name")
        .withColumn("is_main", col("first_seq") == col("main"))
        .select(
            "first_seq",
            "table_name",
            "source_text",
            "type_text",
            "n_events",
            "n_spellings",
            "is_main",
        )
    )


def compute_delay_quantiles(messages: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the maximum and approximate quantiles of the delay from event time to arrival, in milliseconds, per group."""
    messages_with_delay = messages.withColumn(
        "delay", millis_between(col("event_time"), col("arrived_at"))
    )
    quantiles = approx_percentile("delay", list(_QUANTILES.values()), _ACCURACY)
    return messages_with_delay.groupBy(*group_keys).agg(
        count("*").alias("n_records"),
        F.max("delay").alias("max_ms"),
        count_if(col("delay") > 60_000).alias("n_over_minute"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def compute_arrival_lag_days(messages: DataFrame) -> DataFrame:
    """Count events per table and ``lag_days`` from event date to arrival date, with the cumulative ``share_landed``."""
    lag_days = date_diff(to_date("arrived_at"), to_date("event_time"))
    lag_counts = (
        typed_events(messages)
        .groupBy("table_name", lag_days.alias("lag_days"))
        .agg(count("*").alias("n_events"))
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("n_events").over(table_window.orderBy("lag_days")) / F.sum(
        "n_events"
    ).over(table_window)
    return lag_counts.withColumn("share_landed", cumulative_share)
