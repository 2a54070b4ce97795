"""Training data preparation, train/test splitting and deterministic partitioning."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ModelSettings
from cardpulse.functions.numeric import is_finite, deterministic_uniform
from cardpulse.operators.features import INDICATOR_INPUTS
from cardpulse.schema import ROW_SEQ
from cardpulse.sources.workspace import checkpointed

TRAIN = "train"
TEST = "test"

# A random forest caches one weight per row and tree, so a partition of this size uses about 130 MB.
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


class EmptyTrainingSetError(ValueError):
    """Raised when no rows are available for training."""


def select_model_inputs(
    cleaned: DataFrame, settings: ModelSettings, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select only the keys, feature and label inputs, and ``extra_cols``, to keep a cached copy small."""
    required_cols = {ROW_SEQ, *INDICATOR_INPUTS}
    required_cols.update(
        extra_cols, settings.features, (settings.target, settings.split_key)
    )
    return cleaned.select(*(name for name in cleaned.columns if name in required_cols))


def build_training_set(
    features_df: DataFrame, settings: ModelSettings, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the keys, ``extra_cols``, features and 0/1 ``label`` of labelled rows with non-null, finite features."""
    is_complete = reduce(
        operator.and_, (is_finite(F.col(name)) for name in settings.features)
    )
    columns = dict.fromkeys(
        (ROW_SEQ, settings.split_key, *extra_cols, *settings.features)
    )
    label = F.col(settings.target).cast("int")
    return features_df.filter(is_complete & label.isNotNull()).select(
        *columns, label.alias("label")
    )


def with_split(examples: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add a train/test ``split`` column determined only by the split key and the seed."""
    is_test = (
        deterministic_uniform(F.col(settings.split_key), settings.seed)
        < settings.test_fraction
    )
    return examples.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def get_partition_count(num_rows: int) -> int:
    """Return the number of partitions ``repartition_deterministically`` uses for ``num_rows`` rows."""
    return max(_MIN_PARTITIONS, math.ceil(num_rows / _ROWS_PER_PARTITION))


def repartition_deterministically(
    df: DataFrame,
    key_cols: Sequence[str],
    num_rows: int,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Hash-partition ``num_rows`` rows by a unique key, sort each partition by that key and checkpoint the result.

    MLlib seeds its sampling per partition. With deterministic partitioning and order, the same rows give the same
    model on any cluster, and a task retried after executor loss draws the same sample.
    Only ``columns`` are stored, so they are computed once and need not include the key.
    """
    repartitioned_df = df.repartition(
        get_partition_count(num_rows), *key_cols
    ).sortWithinPartitions(*key_cols)
    return checkpointed(repartitioned_df.select(*columns))
