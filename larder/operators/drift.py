"""Measure data drift between purchases made before and after model training."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import in_utc
from larder.operators.purchases import DEMOGRAPHIC_COLUMNS
from larder.sources.folders import materialized

FEATURES = (*DEMOGRAPHIC_COLUMNS, "item_id")


def label_drift(clean_events: DataFrame, trained_at: datetime) -> DataFrame:
    """Compute each label's event counts before and since training, and the change in its share.

    Events with a null timestamp count as historical. ``feature_drift`` is the total variation
    distance between the two periods; it and ``share_change`` are null if either period is empty.
    """
    is_recent = F.coalesce(F.col("event_time") >= in_utc(trained_at), F.lit(False))
    item_label = F.coalesce(F.col("item_id").cast("string"), F.lit("Unknown"))
    counts = materialized(
        clean_events.withColumns({"is_recent": is_recent, "item_id": item_label})
        .unpivot("is_recent", list(FEATURES), "feature", "label")
        .groupBy("feature", "label")
        .agg(
            F.count_if(~F.col("is_recent")).alias("history_events"),
            F.count_if("is_recent").alias("recent_events"),
        )
    )
    count_cols = ("history_events", "recent_events")
    totals = (
        counts.filter(F.col("feature") == FEATURES[0])
        .agg(*map(F.sum, count_cols))
        .first()
    )
    history_share, recent_share = (
        F.try_divide(name, F.lit(total or 0)) for name, total in zip(count_cols, totals)
    )
    changes = counts.withColumns(
        {
            "unseen": F.col("history_events") == 0,
            "share_change": recent_share - history_share,
        }
    )
    drift = (F.sum(F.abs("share_change")) / 2).alias("feature_drift")
    return changes.join(F.broadcast(changes.groupBy("feature").agg(drift)), "feature")
