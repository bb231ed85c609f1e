"""Detect credentials in text and classify them as live or example values by their ownership across the corpus.

A value shared by many owners and repositories is assumed to be copied from documentation. A high-entropy value with a
single owner is probably live. Values are compared by digest, so no credential is shuffled or stored.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from larder.functions.values import column
from larder.llm.arrays import map_batches
from larder.llm.texts import text_or_empty
from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.operators.sieve import KeyBloomFilter
from larder.workspace import materialize

REDACTION = "[REDACTED]"
MIN_LIVE_BITS_PER_CHAR = 2.5


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. Candidates are leftmost, non-overlapping matches whose `value_group` has at least `min_chars`.

    `hint` is an RE2 prefilter that lets most texts skip the slower search; it must match every text with a candidate.
    Matches of a `speculative` pattern are reported only when the ownership check classifies them as live.
    """

    kind: str
    pattern: str
    hint: str
    min_chars: int
    value_group: int = 0
    speculative: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIXED_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])[\w+/-]{24,}"
)
# Credential assignments, cloud access key ids, hexadecimal keys, and long mixed-case alphanumeric tokens.
SECRET_PATTERNS = (
    SecretPattern(
        "assign", _ASSIGNMENT_PATTERN, _ASSIGNMENT_PATTERN, min_chars=12, value_group=2
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", r"AKIA", min_chars=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", r"[0-9a-f]{16}", min_chars=16),
    SecretPattern(
        "opaque", _MIXED_TOKEN_PATTERN, r"[\w+/-]{24}", min_chars=24, speculative=True
    ),
)
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}", re.IGNORECASE
)
_CANDIDATE_SCHEMA = "struct<start: long, kind_no: int, end: long, value_start: long, digest: binary, random: boolean>"


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner with configurable patterns, input columns and ownership thresholds for example values.

    Null texts are treated as empty, and texts are never truncated. A null owner or repository counts as a distinct
    value. Duplicate rows each get a result but do not increase owner or repository counts. Empty input gives an empty
    result. Other columns may have any names.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    owner_column: str = "source"
    repository_column: str = "doc_id"
    min_example_owners: int = 3
    min_example_repositories: int = 5
    patterns: tuple[SecretPattern, ...] = SECRET_PATTERNS

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `findings`, with findings sorted by start offset, then pattern order.

        A finding has a `kind`, code point offsets `start`, `end` and `value_start`, its value's `n_owners` and
        `n_repositories`, and a `status`: "example" if widely shared, else "live" if random-looking, else "weak".
        """
        return self._judged(docs).select("doc_id", "findings")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Redact the value of every non-example finding in the text column, preserving all rows and columns.

        Documents with nothing to redact are unchanged, and nearly all of them avoid a shuffle.
        """
        sensitive = F.filter("findings", lambda finding: finding["status"] != "example")
        spans = (
            self._judged(docs)
            .select("text_key", "text_digest", sensitive.alias("spans"))
            .filter(size("spans") > 0)
        )
        agg_exprs = first("spans").alias("spans"), F.count("*").alias(GROUP_ROWS)
        spans_by_text = spans.groupBy("text_key", "text_digest").agg(*agg_exprs)
        summary = GroupSummary(spans_by_text, ["text_digest"])

        rows = docs.select(
            struct("*").alias("row"), text_or_empty(self.text_column).alias("text")
        )
        flagged = KeyBloomFilter(summary.table, col("text_key")).mark(
            rows, xxhash64("text"), "suspect"
        )
        bloom_hits = summary.join_onto(
            flagged.filter("suspect").withColumn("text_digest", _digest(col("text"))),
            "left",
        )
        redacted_text = arrow_udf(_redact_spans, "string")("text", "spans")
        output_columns = [col("row")[name] for name in docs.columns]
        text_index = docs.columns.index(self.text_column)
        output_columns[text_index] = coalesce(redacted_text, output_columns[text_index])
        return (
            flagged.filter("NOT suspect")
            .select("row.*")
            .union(bloom_hits.select(*output_columns))
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        scanned = materialize(
            self._scan(docs).withColumn("row_no", monotonically_increasing_id()),
            "candidates",
        )
        doc_columns = ["row_no", "doc_id", "text_key", "text_digest"]
        candidates = scanned.select(
            *doc_columns, "owner", "repository", inline("candidates")
        )
        ownership = candidates.groupBy("digest").agg(
            count_distinct(struct("owner")).alias("n_owners"),
            count_distinct(struct("owner", "repository")).alias("n_repositories"),
            F.count("*").alias(GROUP_ROWS),
        )
        enriched = GroupSummary(ownership, ["digest"]).join_onto(candidates)

        has_many_owners = col("n_owners") >= self.min_example_owners
        is_example = has_many_owners & (
            col("n_repositories") >= self.min_example_repositories
        )
        status = (
            when(is_example, "example").when(col("random"), "live").otherwise("weak")
        )
        kind = lit([pattern.kind for pattern in self.patterns])[col("kind_no")]
        is_speculative = lit([pattern.speculative for pattern in self.patterns])[
            col("kind_no")
        ]
        finding = struct(
            kind.alias("kind"),
            "start",
            "end",
            "value_start",
            "n_owners",
            "n_repositories",
            status.alias("status"),
        )
        reported = when(
            ~is_speculative | (status == "live"),
            struct("start", "kind_no", finding.alias("finding")),
        )
        classified = enriched.groupBy(doc_columns).agg(
            sort_array(collect_list(reported))["finding"].alias("findings")
        )
        clean_docs = scanned.filter(col("candidates").isNull())
        return classified.union(
            clean_docs.select(
                *doc_columns, array().cast(classified.schema["findings"].dataType)
            )
        )

    def _scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's `candidates` and text digest, both null if the row has no candidates."""
        text = text_or_empty(self.text_column)
        rows = docs.select(
            column(self.id_column).alias("doc_id"),
            column(self.owner_column).alias("owner"),
            column(self.repository_column).alias("repository"),
            xxhash64(text).alias("text_key"),
            text.alias("text"),
        )
        patterns = self.patterns

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                yield [*batch.columns[:-1], *_scan_texts(batch["text"], patterns)]

        added_fields = StructType.fromDDL(
            f"text_digest binary, candidates array<{_CANDIDATE_SCHEMA}>"
        )
        return map_batches(
            rows, scan_batches, StructType([*rows.drop("text").schema, *added_fields])
        )


def _scan_texts(
    texts: pa.Array, patterns: tuple[SecretPattern, ...]
) -> tuple[list, list]:
    digests = [None] * len(texts)
    candidates = [None] * len(texts)
    for kind_no, pattern in enumerate(patterns):
        regex = re.compile(pattern.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            text = texts[row].as_py()
            for match in regex.finditer(text):
                value = match[pattern.value_group]
                if len(value) < pattern.min_chars:
                    continue
                if candidates[row] is None:
                    digests[row], candidates[row] = (
                        hashlib.sha256(text.encode()).digest(),
                        [],
                    )
                match_fields = (
                    match.start(),
                    kind_no,
                    match.end(),
                    match.start(pattern.value_group),
                )
                candidates[row].append(
                    (
                        *match_fields,
                        hashlib.sha256(value.encode()).digest(),
                        _looks_random(value),
                    )
                )
    return digests, candidates


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_LIVE_BITS_PER_CHAR and not _PLACEHOLDER_PATTERN.search(value)


def _redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Redact the value spans in each text, merging overlapping spans. Return null for rows with null spans."""
    redacted_texts = []
    for text, findings in zip(texts, spans.to_pylist()):
        if findings is None:
            redacted_texts.append(None)
            continue
        original, segments, position = text.as_py(), [], 0
        for start, end in sorted(
            (finding["value_start"], finding["end"]) for finding in findings
        ):
            if start >= position:
                segments.append(original[position:start])
            position = max(position, end)
        redacted_texts.append(REDACTION.join([*segments, original[position:]]))
    return pa.array(redacted_texts, pa.string())


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))
