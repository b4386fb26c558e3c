"""Predict an event's table from its field paths using multinomial naive Bayes.

Training and scoring run on distinct outlines rather than on events. The model is a table joined on the path, so it
does not need to fit in memory, and each path set is scored only against tables seen with at least one of its paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    explode,
    lit,
    log,
    log1p,
    regexp_extract_all,
    size,
    struct,
)

from eventweir.functions.columns import ColumnOrName, digest
from eventweir.functions.trees import ENTRY_BREAK, PART_BREAK
from eventweir.warehouse.scratch import ScratchSpace

SMOOTHING = 0.01
ANY_PATH = "*"


def suggest_tables(events: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Train a model to predict ``label`` from ``outline``, using the events where ``trains`` is true.

    Return the remaining events with a ``suggested_table`` and its ``confidence``.
    """
    events = scratch.keep(events.withColumn("set_id", digest("outline")))
    training_df = (
        events.filter("trains")
        .groupBy("outline", "label")
        .agg(count("*").alias("n_events"))
    )
    model = scratch.keep(
        train_model(training_df.withColumn("paths", extract_data_paths("outline")))
    )

    scoring_df = events.filter("NOT trains")
    path_sets = (
        scoring_df.select("set_id", "outline")
        .distinct()
        .select("set_id", extract_data_paths("outline").alias("paths"))
    )
    suggestions = scratch.keep(predict_tables(scratch.keep(path_sets), model))
    return scoring_df.join(suggestions, "set_id", "left").drop(
        "set_id", "outline", "trains"
    )


def extract_data_paths(outline: ColumnOrName) -> Column:
    """Return the distinct paths under ``Data`` in an event's outline, in sorted order."""
    return array_distinct(
        regexp_extract_all(
            outline, lit(rf"(?:\A|{ENTRY_BREAK})(Data\.[^{PART_BREAK}]*)")
        )
    )


def train_model(training_df: DataFrame) -> DataFrame:
    """Count events per label and path, given rows of ``paths``, ``label`` and ``n_events``.

    The ``ANY_PATH`` row holds each label's total event count.
    """
    exploded = training_df.withColumn("path", explode(array_append("paths", ANY_PATH)))
    return exploded.groupBy("label", "path").agg(F.sum("n_events").alias("n_events"))


def predict_tables(path_sets: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most likely label for each ``set_id`` from its ``paths``, as ``suggested_table`` and ``confidence``.

    Sets with no known paths default to the most frequent label. Both inputs are scanned multiple times.
    """
    priors = model.filter(col("path") == ANY_PATH).selectExpr(
        "label", "n_events AS n_labelled"
    )
    default_label = priors.select(
        F.max(struct("n_labelled", "label"))["label"]
    ).scalar()
    default_confidence = priors.select(
        F.max("n_labelled") / F.sum("n_labelled")
    ).scalar()

    odds = exp(col("score") - F.max("score").over(Window.partitionBy("set_id")))
    scores = _compute_log_scores(
        path_sets, model.filter(col("path") != ANY_PATH), priors
    ).withColumn("odds", odds)
    predictions = scores.groupBy("set_id").agg(
        F.max(struct("score", "label"))["label"].alias("label"),
        (1 / F.sum("odds")).alias("share"),
    )
    return path_sets.join(predictions, "set_id", "left").select(
        "set_id",
        coalesce("label", default_label).alias("suggested_table"),
        F.round(coalesce("share", default_confidence), 9).alias("confidence"),
    )


def _compute_log_scores(
    path_sets: DataFrame, path_counts: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute unnormalized log-probabilities per path set and label.

    Every path contributes the smoothed log-likelihood of an unseen path, plus a gain if it was seen with the label.
    """
    # Decimal sums are independent of row order, which keeps ties between labels deterministic.
    log_gain = log1p(col("n_events") / SMOOTHING).cast("decimal(18, 12)")
    total_gains = (
        path_sets.select(
            "set_id", size("paths").alias("set_size"), explode("paths").alias("path")
        )
        .join(path_counts.select("path", "label", log_gain.alias("earns")), "path")
        .groupBy("set_id", "set_size", "label")
        .agg(F.sum("earns").cast("double").alias("earned"))
    )
    vocab_size = path_counts.select(count_distinct("path")).scalar()
    label_totals = path_counts.groupBy("label").agg(F.sum("n_events").alias("n_paths"))
    label_stats = label_totals.withColumn(
        "unseen", log(SMOOTHING / (col("n_paths") + SMOOTHING * vocab_size))
    )
    score = log("n_labelled") + col("earned") + col("set_size") * col("unseen")
    return total_gains.join(label_stats.join(priors, "label"), "label").select(
        "set_id", "label", score.alias("score")
    )
