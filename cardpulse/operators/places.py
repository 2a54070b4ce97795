"""Filter Parquet rows by file and row index, so only the columns needed to select them are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.skew import fits_broadcast
from cardpulse.sources.workspace import checkpointed

ROW_LOCATION_COLUMNS = ("_stored_file", "_stored_row")

# Number of bits in a Spark bitmap.
_BLOCK_ROWS = 32_768


def with_row_location(parquet_df: DataFrame) -> DataFrame:
    """Add ``ROW_LOCATION_COLUMNS`` to rows read directly from Parquet. The location is unique even for duplicates."""
    metadata = parquet_df.metadataColumn("_metadata")
    return parquet_df.withColumns(
        dict(
            zip(
                ROW_LOCATION_COLUMNS,
                (F.xxhash64(metadata["file_path"]), metadata["row_index"]),
            )
        )
    )


def has_enough_row_groups(parquet_df: DataFrame) -> bool:
    """Return whether the Parquet files have enough row groups to use at least half the cores without a shuffle."""
    metadata = parquet_df.metadataColumn("_metadata")
    num_splits = (
        parquet_df.select(metadata["file_path"], metadata["file_block_start"])
        .distinct()
        .count()
    )
    return 2 * num_splits >= parquet_df.sparkSession.sparkContext.defaultParallelism


def _bitmap_to_array(bitmap: Column) -> Column:
    """Convert a bitmap to an array of bytes. A join reads an array in place but copies a binary value for every row."""

    def get_signed_byte(position: Column) -> Column:
        unsigned = F.conv(F.hex(F.substring(bitmap, position, 1)), 16, 10).cast("int")
        return (unsigned.bitwiseXOR(128) - 128).cast("tinyint")

    return F.transform(F.sequence(F.lit(1), F.length(bitmap)), get_signed_byte)


def filter_by_row_location(
    parquet_df: DataFrame, locations_df: DataFrame
) -> DataFrame | None:
    """Return the Parquet rows at the given locations without shuffling them.

    The locations are broadcast as bitmaps with one bit per stored row. Return ``None`` if the bitmaps are too large
    to broadcast, which happens at about half a billion rows.
    """
    file_hash, row_index = map(F.col, ROW_LOCATION_COLUMNS)
    block_start = row_index - row_index % _BLOCK_ROWS
    bit_offset = row_index % _BLOCK_ROWS
    # Repartition by block first, or every task would shuffle a partial bitmap for every block.
    offsets_df = locations_df.select(
        file_hash.alias("_file"), block_start.alias("_block"), bit_offset.alias("_bit")
    ).repartition("_file", "_block")
    bitmaps_df = checkpointed(
        offsets_df.groupBy("_file", "_block").agg(
            F.bitmap_construct_agg("_bit").alias("_bitmap")
        )
    )
    if not fits_broadcast(bitmaps_df):
        return None
    lookup_df = bitmaps_df.select(
        "_file", "_block", _bitmap_to_array(F.col("_bitmap")).alias("_bytes")
    )
    is_bit_set = (
        F.bit_get(
            F.get("_bytes", F.shiftright(bit_offset, 3).cast("int")),
            (bit_offset % 8).cast("int"),
        )
        == 1
    )
    join_condition = (
        (file_hash == F.col("_file")) & (block_start == F.col("_block")) & is_bit_set
    )
    return (
        with_row_location(parquet_df)
        .join(F.broadcast(lookup_df), join_condition, "left_semi")
        .drop(*ROW_LOCATION_COLUMNS)
    )
