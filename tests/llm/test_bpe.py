import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from larder.llm import queries
from larder.llm.bpe import BpeCodec
from larder.llm.tree_concat import encode_by_halves
from larder.llm.vocabulary import Vocabulary, get_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, table

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Contractions, special tokens, characters that Unicode normalisation composes or reorders, and whitespace variants.
EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "'re",
    "ll",
    "the",
    "ing",
    "a",
    "A",
    "7",
    "!",
    ".",
    "<|endoftext|>",
    "<|",
    "é",
    "̣",
    "́",
]
EDGE_CASE_FRAGMENTS += [
    "ᄀ",
    "ᅡ",
    "ᆨ",
    "İ",
    "Σ",
    "😀",
    "漢",
    " ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "\0",
]


@cache
def loaded(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(Path(get_vocabulary_path(name)).read_text()), Tokenizer.from_file(
        get_vocabulary_path(name)
    )


def library_round_trip(name: str, text: str | None) -> tuple[bytes, str]:
    tokenizer = loaded(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 37, 150])
        ),
        max_size=60,
    ),
    st.integers(3, 200),
)
def test_encode_by_halves_matches_full_text_encoding(name, runs, leaf_chars):
    text = "".join(fragment * count for fragment, count in runs)
    assert encode_by_halves([text], loaded(name)[0], leaf_chars) == [
        library_round_trip(name, text)[0]
    ]


def test_merging_halves_of_unspaced_text_reencodes_only_small_windows(monkeypatch):
    text = random_text(random.Random(5), 8000, "etaoinshr").replace(" ", "")
    inputs = []
    vocab = loaded(TOKENIZER_FILES[0])[0]
    monkeypatch.setattr(
        vocab,
        "encode",
        lambda texts, encode=vocab.encode: inputs.extend(texts) or encode(texts),
    )
    assert encode_by_halves([text], vocab, 2000) == [
        library_round_trip(TOKENIZER_FILES[0], text)[0]
    ]
    assert max(map(len, inputs)) <= 2000 and sum(map(len, inputs)) < 1.3 * len(text)


def test_batched_merge_matches_reference_tokenizer_across_character_classes():
    rng = random.Random(6)
    chars = [chr(code_point) for code_point in range(0x1200)]
    texts = [f"{char} a{char}B {char}{char}. 1{char}'s" for char in chars]
    alphabets = ([*"etaoinshrAB .,1", *rng.sample(chars, 3)] for _ in range(3000))
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(90))) for alphabet in alphabets
    ]
    assert loaded(TOKENIZER_FILES[0])[0]._merger is not None
    assert loaded(TOKENIZER_FILES[0])[0].encode(texts) == [
        library_round_trip(TOKENIZER_FILES[0], text)[0] for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_handles_spans_across_tasks_and_edge_case_rows(spark, name):
    rng = random.Random(7)
    rows = [(n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40 * n))) for n in range(25)]
    rows += [
        *rows[-3:],
        rows[1],
        (24, "same id " * 99),
        (30, None),
        (None, "x" * 5000),
        (31, " \n " * 300),
    ]
    codec = BpeCodec(spark, get_vocabulary_path(name), leaf_chars=100, span_chars=300)
    encoded_df = codec.encode(table(spark, rows), with_decoded=True).withColumn(
        "again", codec.decode(col("ids"))
    )
    round_trips = [(doc_id, *library_round_trip(name, text)) for doc_id, text in rows]
    assert_same_rows(encoded_df, [(*row, row[-1]) for row in round_trips])
    assert codec.encode(table(spark, [])).isEmpty()


def test_query_matches_reference_tokenizer(spark, data_root):
    expected = []
    for doc in pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist():
        ids, decoded = library_round_trip(queries.VOCABULARY_FILE, doc["text"])
        expected.append(
            (
                doc["doc_id"],
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, f"{data_root}/sf0.01"), expected)
