"""BPE encoding and decoding of documents. Long texts are encoded in spans and merged by tree concatenation."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from larder.functions.values import column
from larder.llm.arrays import (
    map_batches,
    pack_binary_array,
    prepare_workers,
    slice_batches,
    unpack_binary_array,
)
from larder.llm.texts import text_or_empty
from larder.llm.tree_concat import EncodedText, concatenate, encode_by_halves
from larder.llm.vocabulary import ID_TYPE, load_vocabulary

LEAF_CHARS = 4096
# Longer texts are split into spans of at most this length, so that separate tasks can encode them.
SPAN_CHARS = 2**16


class BpeCodec:
    """BPE codec that matches the `tokenizers` library, without added special tokens, truncation or padding.

    `vocabulary_path` is a tokenizer JSON file on the driver. Each row's token ids are packed into one binary value
    of little-endian unsigned integers, the format that training data loaders memory-map.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary_path: str,
        leaf_chars: int = LEAF_CHARS,
        span_chars: int = SPAN_CHARS,
    ):
        prepare_workers(spark)
        tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
        self.vocabulary_size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._leaf_chars = leaf_chars
        self._span_chars = span_chars

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text_column: str = "text",
        id_bytes: int = 4,
        with_decoded: bool = False,
    ) -> DataFrame:
        """Return the `keep` columns and token `ids` of `id_bytes` bytes each. `with_decoded` adds the `decoded` text.

        Null or empty text produces no tokens. Duplicate rows are preserved, empty input returns an empty table, and
        other columns are ignored. Only texts longer than one span are shuffled.
        """
        if id_bytes not in (2, 4) or self.vocabulary_size > 256**id_bytes:
            raise ValueError(
                "id_bytes must be 2 or 4, and wide enough for the vocabulary"
            )
        keep_struct = struct(*(column(name).alias(name) for name in keep))
        input_df = docs.select(
            keep_struct.alias("row"), text_or_empty(text_column).alias("text")
        )
        tokenizer_broadcast = self._definition
        leaf_chars = self._leaf_chars

        def build_output_columns(keep_values: pa.Array, encoded: list[bytes]) -> list:
            token_ids = pa.array(encoded, pa.binary())
            values, offsets = unpack_binary_array(token_ids, ID_TYPE)
            decoded = (
                [load_vocabulary(tokenizer_broadcast.value).decode(token_ids)]
                if with_decoded
                else []
            )
            return [
                keep_values,
                pack_binary_array(values.astype(f"<u{id_bytes}", copy=False), offsets),
                *decoded,
            ]

        def encode_texts(batch: pa.RecordBatch) -> list[bytes]:
            texts = batch["text"].to_numpy(zero_copy_only=False).tolist()
            return encode_by_halves(
                texts, load_vocabulary(tokenizer_broadcast.value), leaf_chars
            )

        def encode_short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in slice_batches(batches, "text"):
                yield build_output_columns(batch["row"], encode_texts(batch))

        def encode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in slice_batches(batches, "text"):
                yield [*batch.columns, encode_texts(batch)]

        def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for row_index, (n_copies, spans) in enumerate(
                    zip(batch["copies"].to_pylist(), batch["spans"])
                ):
                    encoded_spans = [
                        EncodedText(span["text"], span["ids"]) for span in spans.as_py()
                    ]
                    token_ids = concatenate(
                        [encoded_spans], load_vocabulary(tokenizer_broadcast.value)
                    )
                    yield from [
                        build_output_columns(batch["row"].take([row_index]), token_ids)
                    ] * n_copies

        is_long = octet_length("text") > self._span_chars
        spans_df = self._spans(input_df.filter(is_long))
        encoded_spans_df = map_batches(
            spans_df,
            encode_spans,
            StructType(list(spans_df.schema)).add("ids", "binary"),
        )
        sorted_spans = sort_array(collect_list(struct("span_no", "text", "ids")))
        long_texts_df = encoded_spans_df.groupBy("row", "digest", "copies").agg(
            sorted_spans.alias("spans")
        )

        added_fields = StructType.fromDDL(
            "ids binary, decoded string" if with_decoded else "ids binary"
        )
        schema = StructType([input_df.schema["row"], *added_fields])
        short_texts_df = map_batches(
            input_df.filter(~is_long), encode_short_texts, schema
        )
        encoded_df = short_texts_df.union(
            map_batches(long_texts_df, merge_spans, schema)
        )
        return encoded_df.select("row.*", *added_fields.names)

    def decode(self, token_ids: Column) -> Column:
        """Decode a column of 32-bit token ids to text, including special tokens. Null decodes to an empty string."""
        tokenizer_broadcast = self._definition

        def decode(batch: pa.Array) -> pa.Array:
            return load_vocabulary(tokenizer_broadcast.value).decode(
                batch.fill_null(b"")
            )

        return arrow_udf(decode, "string")(token_ids)

    def _spans(self, df: DataFrame) -> DataFrame:
        """Split each text evenly into 2^k spans. The shuffle that distributes them also deduplicates and counts them."""
        span_chars = self._span_chars

        def split_into_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for row_index, value in enumerate(batch["text"]):
                    text = value.as_py()
                    n_spans = 2 << (len(text) // (2 * span_chars)).bit_length()
                    spans = [
                        text[len(text) * i // n_spans : len(text) * (i + 1) // n_spans]
                        for i in range(n_spans)
                    ]
                    yield [
                        *batch.select(["row", "digest"])
                        .take([row_index] * n_spans)
                        .columns,
                        np.arange(n_spans),
                        spans,
                    ]

        schema = StructType(
            [
                df.schema["row"],
                *StructType.fromDDL("digest string, span_no long, text string"),
            ]
        )
        spans_df = map_batches(
            df.withColumn("digest", sha2("text", 256)), split_into_spans, schema
        )
        return spans_df.groupBy(schema.names).agg(count("*").alias("copies"))
