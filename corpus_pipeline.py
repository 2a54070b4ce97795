"""Five-stage pipeline that builds a training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage's output is
materialized as a table and read by the next. Every stage processes full texts, returns empty output for empty input,
and passes extra columns through unchanged regardless of their names; only the last stage adds a column.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.decontamination import find_contamination
from cardpulse.llm.jaccard_join import drop_near_duplicates
from cardpulse.llm.mixing import plan_mix, explode_copies
from cardpulse.llm.quality_rules import apply_rules, calibrate_rules
from cardpulse.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from cardpulse.llm.secret_scan import find_secrets
from cardpulse.session import build_session
from cardpulse.sources.tables import write_table
from cardpulse.sources.workspace import make_output_path

# Drop the entire document when more than this fraction of its words matches the benchmark.
MAX_BENCHMARK_SHARE = 0.5


def _wrap_documents(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in a ``doc`` struct so its outputs cannot overwrite columns."""
    return docs_df.select("doc_id", "text", *columns, F.struct("*").alias("doc"))


def _replace_text(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Unwrap the documents and replace their text, recomputing ``n_chars`` where the text changed."""
    updated_doc = F.col("doc").withField("text", new_text)
    for field in wrapped_df.schema["doc"].dataType:
        if field.name == "n_chars":
            updated_doc = updated_doc.withField(
                field.name, F.length(new_text).cast(field.dataType)
            )
    return wrapped_df.select(
        F.when(new_text != F.col("text"), updated_doc)
        .otherwise(F.col("doc"))
        .alias("doc")
    ).select("doc.*")


def filter_by_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, with thresholds calibrated per language on this input's labels.

    Null and empty texts are dropped. Duplicate rows and null IDs get no special handling; null is its own language.
    """
    calibration = calibrate_rules(docs_df, read_corpus_table(spark, sf_dir, "labels"))
    return (
        apply_rules(_wrap_documents(docs_df, "lang"), calibration)
        .filter("kept")
        .select("doc.*")
    )


def deduplicate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Among rows with the same ID, the one whose text sorts last is kept. Rows with a null ID or no words are all kept.
    """
    return drop_near_duplicates(docs_df)


def decontaminate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents whose overlap is strictly above ``MAX_BENCHMARK_SHARE``.

    Null and empty texts are kept. Duplicate rows and null IDs get no special handling.
    """
    scanned_df = find_contamination(
        _wrap_documents(docs_df), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(
        scanned_df.filter(F.col("n_hit") <= MAX_BENCHMARK_SHARE * F.col("n_words")),
        F.col("kept_text"),
    )


def mask_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the value of every detected secret. All rows are kept, and null and empty texts are unchanged."""
    return _replace_text(find_secrets(_wrap_documents(docs_df)), F.col("masked_text"))


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source meets its target share of words; ``copy`` indexes the copies.

    Null and empty texts are dropped, null is its own source, and duplicate rows each get the same number of copies.
    """
    copies_df = explode_copies(
        plan_mix(_wrap_documents(docs_df, "source"), SOURCE_WEIGHTS)
    )
    return copies_df.select(
        F.col("doc").withField("copy", F.col("copy")).alias("doc")
    ).select("doc.*")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the training mix. Empty input produces empty output.

    Each stage writes a table named after it to ``output_dir``, by default a new directory in ``spark.checkpoint.dir``.
    """
    output_path = output_dir or make_output_path(spark, "corpus")
    docs_df = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs_df = write_table(stage(spark, docs_df, sf_dir), output_path, name)
    return docs_df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    print(
        f"{run(build_session(), args.data_dir, args.output_dir).count()} documents in the mix"
    )


if __name__ == "__main__":
    main()
