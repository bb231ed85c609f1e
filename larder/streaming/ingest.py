"""Streaming ingestion and cleaning of food records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from larder.functions.values import quoted
from larder.operators.cleaning import Preprocessor, clean_by_file
from larder.schema import LABEL, NUTRIENTS, RATIO
from larder.sources.parquet import escape_glob
from larder.sources.raw_files import RAW_FILE_GLOB, SOURCE_FILE, parse_file_key
from larder.streaming.job import StreamJob
from larder.streaming.tables import AppendTable, SinkTable
from larder.workspace import scratch_scope

# The file source skips files older than maxFileAge (one week by default), but backfills can include files of any age.
UNLIMITED_FILE_AGE = "100000d"


class _FoodStream(StreamJob):
    """Base class for food streaming jobs with configurable nutrient columns."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        interval: str | None = None,
        nutrients: Sequence[str] = NUTRIENTS,
    ):
        super().__init__(spark, job_dir, interval)
        self._nutrients = nutrients
        self._nutrients_schema = ", ".join(
            f"{quoted(name)} double" for name in nutrients
        )


class MergeStream(_FoodStream):
    """Cleans each new raw file using per-file outlier bounds and appends its rows to the merged table.

    The file source never splits a file across micro-batches, so the bounds are exact without any streaming state.
    """

    @property
    def merged(self) -> AppendTable:
        source_fields = (
            "data_year int, country string, file_id bigint, product_id bigint"
        )
        return AppendTable(
            self.folder / "merged",
            f"{source_fields}, {self._nutrients_schema}, {RATIO} double",
        )

    def start(
        self, root: str, max_files_per_batch: int = 10_000
    ) -> list[StreamingQuery]:
        reader = self.spark.readStream.schema(
            f"product_id bigint, {self._nutrients_schema}"
        )
        reader = reader.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        raw_df = reader.parquet(f"{escape_glob(root)}/{RAW_FILE_GLOB}")
        foods_df = raw_df.select(col("_metadata.file_path").alias(SOURCE_FILE), "*")
        return [self._each_batch("merged", foods_df, "append", self._merge)]

    def _merge(self, foods_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            keyed_df = foods_df.withColumn("_file", xxhash64(SOURCE_FILE))
            cleaned_df = clean_by_file(
                keyed_df, ["_file"], [SOURCE_FILE, "product_id"], self._nutrients
            )
            self.merged.write(
                cleaned_df.select(*parse_file_key(col(SOURCE_FILE)), "*"), batch_id
            )


class PreprocessStream(_FoodStream):
    """Appends incoming foods to a model-ready table, using outlier bounds fitted once on the existing dataset."""

    KEEP = ("product_id", "file_id")

    @property
    def prepared(self) -> SinkTable:
        schema = f"product_id bigint, file_id bigint, {self._nutrients_schema}, {LABEL} bigint, {RATIO} double"
        return SinkTable(self.folder / "prepared", schema)

    def start(
        self, foods_df: DataFrame, reference_df: DataFrame
    ) -> list[StreamingQuery]:
        outlier_bounds = self._fixed(
            "fences",
            lambda: Preprocessor.fit(reference_df, self._nutrients).to_document(),
        )
        preprocessor = Preprocessor.from_document(outlier_bounds)
        return [
            self._start(
                "prepared",
                self.prepared.writer(preprocessor.transform(foods_df, self.KEEP)),
            )
        ]
