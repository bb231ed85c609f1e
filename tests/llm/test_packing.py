import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm import queries
from larder.llm.bpe import BpeCodec
from larder.llm.packing import (
    CREDIT_BITS,
    INITIAL_CREDIT,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from larder.llm.vocabulary import get_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, table

SCHEMA = "doc_id long, text string, source string"
END = queries.END_OF_DOCUMENT_ID


@pytest.fixture(scope="module")
def codec(spark):
    return BpeCodec(spark, get_vocabulary_path(queries.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.VOCABULARY_FILE))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4"
    )


def count_tokens_by_source(pieces: list, window: int) -> list[Counter]:
    """Return per-source token counts for each window, asserting that the pieces are packed contiguously."""
    position, windows = 0, defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, window
        ) and 0 < piece.length <= window - piece.offset
        position += piece.length
        windows[piece.sequence_id][piece.source] += piece.length
    return list(windows.values())


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(2**13, 9 << CREDIT_BITS)),
        min_size=1,
        max_size=5,
    )
)
def test_closed_form_matches_sequential_deficit_round_robin(queues):
    lengths, quanta = map(np.array, zip(*queues))
    emitted = [0] * len(queues)
    deficits = [INITIAL_CREDIT] * len(queues)
    output = []
    while len(output) < lengths.sum():
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while (
                deficits[queue] >= 1 << CREDIT_BITS and emitted[queue] < lengths[queue]
            ):
                output.append((queue, emitted[queue]))
                emitted[queue] += 1
                deficits[queue] -= 1 << CREDIT_BITS
    tokens = np.array(output, np.int64).reshape(-1, 2).T
    assert DeficitRoundRobin(lengths, quanta).output_position(*tokens).tolist() == list(
        range(len(output))
    )


def test_windows_match_target_mixture_and_preserve_tokens_of_edge_case_rows(
    spark, codec, ids_of
):
    rng = random.Random(8)
    targets = {"web": 0.5, "code": 0.3, "books": 0.2, "absent": 0.0}
    rows = [
        (n, random_text(rng, rng.randrange(60)), ["web", "code", "books"][n % 3])
        for n in range(90)
    ]
    rows += [
        rows[0],
        (100, None, "web"),
        (101, "", None),
        (None, "no id", "rare"),
        (102, random_text(rng, 20_000), "books"),
    ]
    packed_df = pack_documents(table(spark, rows, SCHEMA), codec, END, 64, targets)
    pieces = packed_df.collect()
    for mixture in count_tokens_by_source(pieces, 64)[:40]:
        assert all(
            abs(mixture[source] - 64 * share) <= 2 for source, share in targets.items()
        )

    tokens = Counter(
        (p.doc_id, p.start + n, token)
        for p in pieces
        for n, token in enumerate(np.frombuffer(p.ids, "<u4"))
    )
    assert tokens == Counter(
        (doc_id, n, token)
        for doc_id, text, _ in rows
        for n, token in enumerate(ids_of(text))
    )
    assert_same_rows(
        pack_documents(
            table(spark, rows[::-1], SCHEMA).repartition(5), codec, END, 64, targets
        ),
        pieces,
    )

    stream = b"".join(
        piece.ids
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    )
    sequences = sorted(assemble_sequences(packed_df, 64, pad_id=7).collect())
    assert b"".join(row.ids for row in sequences) == stream + b"\7\0\0\0" * (
        -len(stream) // 4 % 64
    )


@pytest.mark.parametrize("window", [4096, 256])
def test_mixture_drift_is_bounded_with_a_thousand_sources(spark, codec, ids_of, window):
    rng = random.Random(9)
    sources = [None, "", *map(str, range(998))]
    rows = [(n, random_text(rng, 12), sources[n % 1000]) for n in range(2000)]
    rows += [rows[0], (None, None, "tiny")]
    pieces = pack_documents(table(spark, rows, SCHEMA), codec, END, window).collect()
    windows, emitted, max_drift = count_tokens_by_source(pieces, window), Counter(), 0
    totals = sum(windows, Counter())
    for mixture in windows:
        emitted += mixture
        progress = emitted.total() / totals.total()
        max_drift = max(
            max_drift,
            *(abs(emitted[source] - n * progress) for source, n in totals.items()),
        )
    largest_quantum = window * max(totals.values()) / totals.total()
    assert max_drift <= largest_quantum + 1

    packed_tokens = (
        (p, n, token)
        for p in pieces
        for n, token in enumerate(np.frombuffer(p.ids, "<u4"))
    )
    docs = [(doc_id, source, ids_of(text)) for doc_id, text, source in rows]
    expected = Counter(
        (doc_id, source, len(ids), *token)
        for doc_id, source, ids in docs
        for token in enumerate(ids)
    )
    assert (
        Counter(
            (p.doc_id, p.source, p.doc_tokens, p.start + n, token)
            for p, n, token in packed_tokens
        )
        == expected
    )
    reordered_df = pack_documents(
        table(spark, rows[::-1], SCHEMA).repartition(5), codec, END, window
    )
    assert Counter(reordered_df.collect()) == Counter(pieces)


def test_empty_table(spark, codec):
    assert pack_documents(table(spark, [], SCHEMA), codec, END).isEmpty()


def test_query_packs_every_token_once_and_preserves_source_proportions(
    spark, data_root, ids_of
):
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()
    tokens_by_doc = {doc["doc_id"]: ids_of(doc["text"]) for doc in docs}
    pieces = queries.packed_pieces(spark, f"{data_root}/sf0.01").collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}

    windows = count_tokens_by_source(pieces, 4096)
    totals = sum(windows, Counter())
    for mixture in windows[:-1]:
        assert all(
            abs(mixture[source] - 4096 * n / totals.total()) <= len(totals) / 2
            for source, n in totals.items()
        )
