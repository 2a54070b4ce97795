"""Audit job that reports the row-level effects of cleaning an extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.operators import cleaning, profiling, quality, sketches
from cardpulse.sources.tables import write_tables


def run_audit(
    raw: DataFrame, output_dir: str, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Write the quality report, removed and flagged rows, duplicate and frequent IDs, and spelling variants."""
    tables = {
        "quality_report": quality.build_quality_report(raw, as_of, policy),
        "removed_rows": cleaning.removed_rows(raw),
        "flagged_rows": quality.get_flagged_rows(raw, as_of, policy),
        "duplicate_id_conflicts": quality.find_duplicate_id_conflicts(raw),
        "frequent_ids": sketches.find_frequent_values(
            raw, [name for name in sketches.ID_COLUMNS if name in raw.columns]
        ),
        "spelling_variants": profiling.find_spelling_variants(raw),
    }
    return write_tables(tables, output_dir)
