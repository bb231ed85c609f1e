import re
from hashlib import sha256

import pyarrow.parquet as pq

from larder.llm import queries
from larder.llm.secret_scan import REDACTION, SecretScanner
from tests.compare import assert_same_rows
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, source string"
# All credentials below are fake test values.
COPIED = "AKIA" + "TESTKEY1234567Q"
PRIVATE = "0f1e2d3c4b5a69788796"
OPAQUE = "madeUp0Token1For2This3Test4"
ROWS = [
    *((n, f"see {COPIED} and {OPAQUE}Z", f"owner{n % 3}") for n in range(6)),
    *((10 + n, f"é😀 Password = '{PRIVATE}'", "owner0") for n in range(6)),
    (
        20,
        "token=secret: not_seen_after_a_failed_match, api_key=your_key_goes_here",
        None,
    ),
    (21, "word " * 100_000 + OPAQUE, "owner1"),
    (21, "word " * 100_000 + OPAQUE, "owner1"),
    (22, None, "owner1"),
    (22, "", "owner1"),
    (None, "paſſword=abcdefghijklmnop AKIASHORT", "owner2"),
]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    scanned_rows = SecretScanner().findings(table(spark, ROWS, SCHEMA)).collect()
    actual = [
        (row.doc_id, [tuple(finding) for finding in row.findings])
        for row in scanned_rows
    ]
    expected = [
        *((n, [("access", 4, 23, 4, 3, 6, "example")]) for n in range(6)),
        *(
            (
                10 + n,
                [
                    ("assign", 3, 35, 15, 1, 6, "live"),
                    ("hex", 15, 35, 15, 1, 6, "live"),
                ],
            )
            for n in range(6)
        ),
        (20, [("assign", 45, 71, 53, 1, 1, "weak")]),
        *[(21, [("opaque", 500_000, 500_027, 500_000, 1, 1, "live")])] * 2,
        *[(22, [])] * 2,
        (None, []),
    ]
    assert_same_rows(actual, expected)


def test_redact_masks_only_private_values(spark):
    docs_df = table(spark, ROWS, SCHEMA)
    redacted_df = SecretScanner().redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    secret_pattern = re.compile(f"{PRIVATE}|{OPAQUE}$|your_key_goes_here")
    expected = [
        (doc_id, text and secret_pattern.sub(REDACTION, text), source)
        for doc_id, text, source in ROWS
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "source"), expected)


def test_empty_table(spark):
    assert SecretScanner().findings(table(spark, [], SCHEMA)).isEmpty()


def test_query_matches_python_regex_reference(spark, data_root):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    expected = []
    for doc in pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist():
        findings = [
            [m for m in re.finditer(regex, doc["text"]) if len(m[group]) >= min_len]
            for _, regex, group, min_len in rules
        ]
        spans = sorted(
            (m.start(), rule_idx, m.end())
            for rule_idx, matches in enumerate(findings)
            for m in matches
        )
        serialized_spans = ",".join(
            f"{rules[rule_idx][0]}:{start}:{end}" for start, rule_idx, end in spans
        )
        expected.append(
            (
                doc["doc_id"],
                *map(len, findings),
                sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    result_df = queries.secret_findings(spark, f"{data_root}/sf0.01")
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)
