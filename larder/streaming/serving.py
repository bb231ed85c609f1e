"""Streaming inference for incoming requests and food records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from larder.models.scoring import Predictor
from larder.operators.cleaning import encode_labels
from larder.operators.evaluation import accuracy
from larder.operators.requests import (
    SINGLE_ENDPOINT,
    score_requests,
    deduplicate_requests,
    get_rejected_requests,
)
from larder.schema import LABEL
from larder.streaming.job import StreamJob
from larder.streaming.tables import SinkTable, UpsertTable


class ReplyStream(StreamJob):
    """Responds to each single-food request exactly once, even if duplicated or late. State holds only request IDs."""

    def replies(self) -> DataFrame:
        """Return each request's status, plus its prediction and JSON response unless it was rejected."""
        return self._answers.read().select(
            "request_id", "status", "prediction", "response"
        )

    def refused(self) -> DataFrame:
        """Return the rejected requests with their bodies. These are stored in separate status partitions."""
        return get_rejected_requests(self._answers.read())

    def start(
        self, df: DataFrame, predictor: Predictor, watermark_delay: str | None = None
    ) -> list[StreamingQuery]:
        """Start scoring requests. Set `watermark_delay`, such as "1 hour", to evict old request IDs from state."""
        single_food_df = df.filter(col("endpoint") == SINGLE_ENDPOINT)
        responses_df = score_requests(
            deduplicate_requests(single_food_df, disorder=watermark_delay), predictor
        )
        responses_df = responses_df.withColumn(
            "prediction", get("predictions", 0)
        ).drop("predictions")
        return [
            self._start(
                "answers", self._answers.writer(responses_df).partitionBy("status")
            )
        ]

    @property
    def _answers(self) -> SinkTable:
        schema = "request_id bigint, endpoint string, prediction int, response string, body string, status string"
        return SinkTable(self.folder / "answers", schema)


class GradeCatalog(StreamJob):
    """Maintains the predicted grade of each product's latest version, regardless of arrival order.

    Versions are ranked by latest modified_at (nulls count as oldest), then latest delivered_at, then worst grade.
    Using a max allows partial aggregation, so a frequently updated product's versions are combined before the shuffle.
    """

    @property
    def catalog(self) -> UpsertTable:
        schema = "product_id bigint, modified_at timestamp_ntz, delivered_at timestamp_ntz, prediction int"
        return UpsertTable(self.folder / "catalog", schema, ["product_id"])

    def start(self, foods_df: DataFrame, predictor: Predictor) -> list[StreamingQuery]:
        latest = F.max(struct("modified_at", "delivered_at", "prediction")).alias(
            "winner"
        )
        latest_df = (
            predictor.transform(foods_df)
            .groupBy("product_id")
            .agg(latest)
            .select("product_id", "winner.*")
        )
        return [self._each_batch("catalog", latest_df, "update", self.catalog.write)]


class AccuracyStream(StreamJob):
    """Tracks daily and cumulative model accuracy on incoming foods with a valid grade."""

    @property
    def figures(self) -> UpsertTable:
        schema = "delivery_day date, n_rows bigint, n_correct bigint, accuracy double, running_accuracy double"
        return UpsertTable(self.folder / "figures", schema, ["delivery_day"])

    def start(self, foods_df: DataFrame, predictor: Predictor) -> list[StreamingQuery]:
        scored_df = predictor.transform(encode_labels(foods_df))
        daily_df = accuracy(
            scored_df, LABEL, [to_date("delivered_at").alias("delivery_day")]
        )
        return [self._each_batch("figures", daily_df, "complete", self._store)]

    def _store(self, daily_df: DataFrame, batch_id: int) -> None:
        cumulative_window = Window.orderBy("delivery_day")
        running_accuracy = F.sum("n_correct").over(cumulative_window) / F.sum(
            "n_rows"
        ).over(cumulative_window)
        self.figures.write(
            daily_df.withColumn("running_accuracy", running_accuracy), batch_id
        )
