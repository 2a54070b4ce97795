"""Split a stored feed into batches by delivery date."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_delivery_period(feed: DataFrame, num_periods: int) -> list[DataFrame]:
    """Split the feed into consecutive, equal-length delivery date ranges, earliest first."""
    min_date, max_date = feed.agg(
        F.min("delivery_date"), F.max("delivery_date")
    ).first()
    if min_date is None:
        return [feed]
    interval = timedelta(days=math.ceil(((max_date - min_date).days + 1) / num_periods))
    day = F.col("delivery_date")
    return [
        feed.filter(
            (day >= min_date + interval * i) & (day < min_date + interval * (i + 1))
        )
        for i in range(num_periods)
    ]
