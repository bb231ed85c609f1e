"""Language identification by calibrated, sparse logistic regression on TF-IDF character n-grams."""

import io
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    floor,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from larder.functions.values import column
from larder.llm.arrays import map_batches, prepare_workers, slice_batches
from larder.llm.char_ngrams import MAX_FEATURE_BITS, SparseRows, count_ngrams
from larder.llm.ftrl import FtrlParams, fit_temperature, fit_weights, log_softmax
from larder.llm.texts import text_or_empty
from larder.sources.filesystem import Location
from larder.workspace import materialize, materialize_narrow, scratch_scope

UNDETERMINED = "und"
# Maximum number of languages times features. Caps the broadcast model at 128 MiB.
MAX_WEIGHTS = 2**25
EXAMPLES_PER_SHARD = 1000
CALIBRATION_STRIDE = 5
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class LanguageParams:
    """Hyperparameters for language identification.

    Weights and temperature are fitted on at most `max_examples` distinct, untruncated texts per language. Document
    frequencies are always computed over all labelled documents.
    """

    max_examples: int = 2000
    max_order: int = 3
    feature_bits: int = 18
    seed: int = 42
    optimizer: FtrlParams = FtrlParams()

    def __post_init__(self):
        if not 1 <= self.feature_bits <= MAX_FEATURE_BITS:
            raise ValueError(f"feature_bits must be from 1 to {MAX_FEATURE_BITS}")

    def counted(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
        """Yield small slices of the batches, each with the n-gram counts of its `text` column."""
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield batch, count_ngrams(batch["text"], self.max_order, self.feature_bits)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Each prediction depends only on the document's full text.

    Null or empty texts and texts without letters get "und" with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Duplicate rows each get a prediction, empty input produces an empty result, and
    other columns may have any names.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    params: LanguageParams

    def predict(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return the `keep` columns, the most likely language `lang_pred`, and its calibrated probability `score`."""
        passthrough = struct(*(column(name).alias(name) for name in keep))
        predictions = docs.select(
            passthrough.alias("row"),
            self._guess(docs.sparkSession, text_or_empty(text_column)).alias("guess"),
        )
        return predictions.select("row.*", "guess.*")

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        languages: Sequence[str] | None = None,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows predicted as one of `languages` (default: all known) with a score of at least `min_score`.

        The default threshold is low enough to keep texts that are an even mix of two known languages.
        """
        prediction_cols = inline(
            array(self._guess(docs.sparkSession, text_or_empty(text_column)))
        )
        is_target_language = col("lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        predictions = docs.select(struct("*").alias("row"), prediction_cols)
        return predictions.filter(
            is_target_language & (col("score") >= min_score)
        ).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single new file for later use on unlabelled corpora. Does not use pickle."""
        settings = {
            "languages": self.languages,
            "temperature": float(self.temperature),
            "params": asdict(self.params),
        }
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, idf=self.idf, weights=self.weights, settings=json.dumps(settings)
        )
        Location(spark, path).create(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model that `save` wrote to `path`."""
        with np.load(
            io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False
        ) as archive:
            settings = json.loads(archive["settings"].item())
            idf = archive["idf"]
            weights = archive["weights"]
        params = LanguageParams(
            **settings["params"]
            | {"optimizer": FtrlParams(**settings["params"]["optimizer"])}
        )
        return cls(
            tuple(settings["languages"]), idf, weights, settings["temperature"], params
        )

    def _guess(self, spark: SparkSession, text: Column) -> Column:
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value._guess_batch(texts)

        return arrow_udf(predict_language, "lang_pred string, score double")(text)

    def _guess_batch(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        offset = 0
        for batch, counts in (
            self.params.counted([pa.record_batch({"text": texts})])
            if self.languages
            else []
        ):
            log_probs = log_softmax(
                counts.tf_idf(self.idf).times(self.weights).astype(float)
                / self.temperature
            )
            rows_with_letters = np.flatnonzero(
                pc.match_substring_regex(batch["text"], r"\pL")
            )
            labels[offset + rows_with_letters] = log_probs[rows_with_letters].argmax(
                axis=1
            )
            scores[offset + rows_with_letters] = np.exp(
                log_probs[rows_with_letters].max(axis=1)
            )
            offset += len(batch)
        language_codes = pa.array([UNDETERMINED, *self.languages]).take(labels + 1)
        return pa.StructArray.from_arrays(
            [language_codes, pa.array(scores)], ["lang_pred", "score"]
        )


@scratch_scope()
def fit_language_model(
    docs: DataFrame,
    params: LanguageParams = LanguageParams(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the labelled rows. The result is independent of row order and partitioning."""
    labelled = docs.select(
        text_or_empty(text_column).alias("text"),
        column(label_column).cast("string").alias("lang"),
    )
    labelled = labelled.filter(col("lang").isNotNull())
    n_features = 2**params.feature_bits
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().take(MAX_WEIGHTS // n_features + 1))
    )
    if len(doc_counts) * n_features > MAX_WEIGHTS:
        raise ValueError(
            f"more than {MAX_WEIGHTS // n_features} languages need fewer feature_bits"
        )
    if not doc_counts:
        return LanguageModel(
            (),
            np.zeros(n_features, np.float32),
            np.zeros((0, n_features), np.float32),
            1.0,
            params,
        )

    idf = _inverse_document_frequencies(labelled, sum(doc_counts.values()), params)
    examples = materialize(
        _vectorize(_sample_per_language(labelled, doc_counts, params), idf, params),
        "language-examples",
    )
    calibration = examples.filter("calibrates")
    weights = fit_weights(
        examples.filter("NOT calibrates"), len(doc_counts), n_features, params.optimizer
    )
    return LanguageModel(
        tuple(doc_counts),
        idf,
        weights,
        fit_temperature(calibration, calibration.count(), weights),
        params,
    )


def _inverse_document_frequencies(
    labelled: DataFrame, n_docs: int, params: LanguageParams
) -> np.ndarray:
    """Compute the smoothed IDF of each feature, or 0 if unseen. Each task emits one partial count per feature."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        frequencies = np.zeros(2**params.feature_bits, np.int64)
        for _, counts in params.counted(batches):
            np.add.at(frequencies, counts.features, 1)
        yield [np.flatnonzero(frequencies), frequencies[frequencies > 0]]

    totals = (
        map_batches(labelled.select("text"), count_features, "feature long, n long")
        .groupBy("feature")
        .sum("n")
    )
    features, frequencies = (values.to_numpy() for values in totals.toArrow().columns)
    idf = np.zeros(2**params.feature_bits, np.float32)
    idf[features] = 1 + np.log((1 + n_docs) / (1 + frequencies))
    return idf


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], params: LanguageParams
) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes, prefiltering to about twice the sample size."""
    label = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    sample_key = shiftrightunsigned(xxhash64("text", lit(params.seed)), 11) / 2**53
    hashed = labelled.select("text", label.alias("label"), sample_key.alias("draw"))
    candidates = hashed.filter(
        col("draw")
        < lit(_sampling_thresholds(hashed, params.max_examples))[col("label")]
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = candidates.dropDuplicates(["label", "draw"]).withColumn("rank", rank)
    sample = ranked.filter(col("rank") <= params.max_examples)

    n_shards = 1 + math.ceil(
        sum(min(n, params.max_examples) for n in doc_counts.values())
        / EXAMPLES_PER_SHARD
    )
    return sample.select(
        "label",
        (col("rank") % CALIBRATION_STRIDE == 0).alias("calibrates"),
        (floor(col("rank") / CALIBRATION_STRIDE) % n_shards).alias("shard"),
        xxhash64("label", "rank").alias("draw"),
        "text",
    )


def _sampling_thresholds(hashed: DataFrame, max_examples: int) -> list[float]:
    """Find a `draw` threshold per label that keeps at least `max_examples` distinct texts, or all if there are fewer."""
    distinct_hashes = materialize_narrow(
        hashed.select("label", "draw").distinct(), "language-draws"
    )
    n_texts = [n for _, n in sorted(distinct_hashes.groupBy("label").count().collect())]
    thresholds = [2 * max_examples / n for n in n_texts]
    while True:
        sampled_counts = dict(
            distinct_hashes.filter(col("draw") < lit(thresholds)[col("label")])
            .groupBy("label")
            .count()
            .collect()
        )
        undersampled = [
            label
            for label, n in enumerate(n_texts)
            if sampled_counts.get(label, 0) < min(n, max_examples)
        ]
        if not undersampled:
            return thresholds
        for label in undersampled:
            thresholds[label] *= 2


def _vectorize(sample: DataFrame, idf: np.ndarray, params: LanguageParams) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, counts in params.counted(batches):
            vectors = counts.tf_idf(idf)
            list_arrays = [
                pa.ListArray.from_arrays(vectors.offsets, values)
                for values in (vectors.features, vectors.values)
            ]
            yield [*batch.columns[:-1], *list_arrays]

    schema = "label int, calibrates boolean, shard long, draw long, features array<long>, values array<float>"
    return map_batches(sample, vectorize, schema)
