"""One report per corpus operator, over a directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.decontamination import find_contamination
from cardpulse.llm.frames import sanitize_text, extract_words
from cardpulse.llm.jaccard_join import find_similarity_groups
from cardpulse.llm.labels import is_held_out
from cardpulse.llm.licenses import find_licenses
from cardpulse.llm.mixing import plan_mix
from cardpulse.llm.quality_classifier import QualityClassifier
from cardpulse.llm.quality_rules import apply_rules, calibrate_rules
from cardpulse.llm.secret_scan import GENERIC_DETECTORS, find_secrets
from cardpulse.llm.substring_dedup import remove_repeated_passages
from cardpulse.llm.token_counts import count_tokens
from cardpulse.llm.toxicity import ToxicityModel
from cardpulse.sources.filesystem import join_path

SOURCE_WEIGHTS = (5, 2, 1)
DECISION_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows also found under a smaller id; report word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", extract_words(sanitize_text("kept_text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest for the generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _predict_documents(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[ToxicityModel | QualityClassifier],
    held_out: Column,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir)
    scored = model_cls.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one of four folds from training."""
    return _predict_documents(
        spark, data_dir, ToxicityModel, is_held_out(folds=4, fold=2)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, the matching sentences, and the most restrictive licence category."""
    return find_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.concat_ws(",", "licenses").alias("licenses"),
        "license_category",
        F.concat_ws(",", "sentence_ids").alias("sentence_ids"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and link count, at Jaccard similarity >= 0.8 on 5-word shingles."""
    return find_similarity_groups(read_corpus_table(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding out one of five folds from training."""
    return _predict_documents(
        spark, data_dir, QualityClassifier, is_held_out(folds=5, fold=0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document, and its source's target, for a mix the size of the corpus."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and matched items, using 10-grams or the whole item if shorter."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and the results of the fixed and per-language calibrated rules."""
    docs = read_corpus_table(spark, data_dir)
    return apply_rules(
        docs, calibrate_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the context length.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_corpus_table(spark, data_dir), path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
