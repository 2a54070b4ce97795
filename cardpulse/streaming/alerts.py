"""Streaming alerts for unusually large payments, financially stressed clients and churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions.numeric import to_hundredths, double_lit
from cardpulse.incremental.batches import BatchTable
from cardpulse.incremental.summaries import ClientSummary, Measure
from cardpulse.models.risk import RiskModel, with_risk_label
from cardpulse.operators.features import with_stress_flag
from cardpulse.schema import FEED_SEQ
from cardpulse.sources.filesystem import join_path
from cardpulse.streaming.cleaning import CleanFeed
from cardpulse.streaming.jobs import StreamJob
from cardpulse.streaming.replays import deduplicate_stream

_CLIENT_PAYMENT_COLUMNS = (
    FEED_SEQ,
    "transaction_id",
    "client_id",
    "amount",
    "financial_stress_flag",
)


class LargePayments(StreamJob):
    """Appends one alert per payment above the fixed threshold ``fence``. Only the alerts are kept in state."""

    def __init__(self, spark: SparkSession, folder: str, fence: float | None) -> None:
        super().__init__(spark, folder)
        self._fence = double_lit(fence).alias("upper_fence")
        self._alerts = BatchTable(spark, join_path(folder, "alerts"))

    def batch_rows(self, stream: DataFrame) -> DataFrame:
        payments = stream.select(
            FEED_SEQ, "transaction_id", "client_id", "date", "amount"
        )
        return deduplicate_stream(
            payments.filter(F.col("amount") > self._fence)
        ).select("*", self._fence)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._alerts.write(batch_id, batch)

    def read(self) -> DataFrame:
        return self._alerts.read()


class StressAlerts(CleanFeed):
    """Maintains one row per client with a stress-flagged payment, including whether their latest one is flagged."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, folder)
        self._policy = policy
        is_stressed = F.col("financial_stress_flag")
        city = F.col("merchant_city")
        measures = {
            "stressed_rows": Measure(F.sum, is_stressed.cast("bigint")),
            "first_feed_seq": Measure(F.min, F.when(is_stressed, F.col(FEED_SEQ))),
            "first_city": Measure(
                F.min, F.when(is_stressed & city.isNotNull(), F.struct(FEED_SEQ, city))
            ),
            "lowest_credit_score": Measure(
                F.min, F.when(is_stressed, F.col("credit_score"))
            ),
            "newest": Measure(F.max, F.struct(FEED_SEQ, is_stressed)),
        }
        self._clients = ClientSummary(
            spark, join_path(folder, "stress_alerts"), measures
        )

    def payments(self, feed: DataFrame) -> DataFrame:
        return with_stress_flag(feed, self._policy).select(
            *_CLIENT_PAYMENT_COLUMNS, "merchant_city", "credit_score"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        self._clients.update(self.ledger, batch_id)

    def read(self) -> DataFrame:
        stressed_clients = self._clients.entries().filter(F.col("stressed_rows") > 0)
        return stressed_clients.select(
            "client_id",
            "stressed_rows",
            "first_feed_seq",
            F.col("first_city.merchant_city").alias("city"),
            "lowest_credit_score",
            F.col("newest.financial_stress_flag").alias("still_stressed"),
        )


class ChurnScores(CleanFeed):
    """Scores incoming payments with a saved risk model and maintains each client's churn probability and label."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self._model = RiskModel.load(spark, model_path)
        measures = {
            "row_count": Measure(F.sum, F.lit(1).cast("bigint")),
            "stressed_rows": Measure(
                F.sum, F.col("financial_stress_flag").cast("bigint")
            ),
            "probability_hundredths": Measure(
                F.sum, to_hundredths(F.col("churn_probability"))
            ),
        }
        self._clients = ClientSummary(spark, join_path(folder, "client_risk"), measures)

    def payments(self, feed: DataFrame) -> DataFrame:
        return self._model.score(feed).select(
            *_CLIENT_PAYMENT_COLUMNS, "churn_probability"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        self._clients.update(self.ledger, batch_id)

    def read(self) -> DataFrame:
        mean = F.rint(F.col("probability_hundredths") / F.col("row_count")) / 100
        clients = (
            self._clients.entries()
            .withColumn("churn_probability", mean)
            .drop("probability_hundredths")
        )
        return with_risk_label(clients, self._model.policy)
