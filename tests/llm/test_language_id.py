import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, count

from larder.llm import char_ngrams, language_id, queries
from larder.llm.char_ngrams import count_ngrams
from larder.llm.ftrl import FtrlParams
from larder.llm.language_id import LanguageModel, LanguageParams, fit_language_model
from larder.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, table

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгдеж"}


def labelled_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 40, letters), lang)
        for n in range(30)
        for lang, letters in ALPHABETS.items()
    ]
    return [
        *rows,
        *rows[:5],
        (1, None, "aa"),
        (2, "", "bb"),
        (None, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, labelled_rows(), SCHEMA))


def test_ngram_counts_match_padded_words_regardless_of_chunking(monkeypatch):
    monkeypatch.setattr(char_ngrams, "_CHARS_AT_ONCE", 7)
    texts = ["Aa, bÄb1bäb", "", "42", "a"]
    counts = count_ngrams(pa.array(texts), 3, 20)
    for row, padded_words in enumerate([[" aa ", " bäb ", " bäb "], [], [], [" a "]]):
        spans = (
            (word, start, n)
            for word in padded_words
            for n in (1, 2, 3)
            for start in range(len(word) - n + 1)
        )
        ngrams = Counter(word[start : start + n] for word, start, n in spans)
        del ngrams[" "]
        assert sorted(
            counts.values[counts.offsets[row] : counts.offsets[row + 1]]
        ) == sorted(ngrams.values())


def test_predict_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(4)
    long_mixed_text = (
        random_text(rng, 3000, ALPHABETS["aa"])
        + " "
        + random_text(rng, 150_000, ALPHABETS["cc"])
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 … ́"),
        (3, "HIJK kji"),
        (3, "HIJK kji"),
        (None, long_mixed_text),
    ]
    docs_df = table(spark, rows)
    predictions = model.predict(docs_df).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        zip([0, 1, 2, 3, 3, None], ["und"] * 3 + ["bb", "bb", "cc"]),
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )

    filtered_df = model.keep_identified(docs_df, languages=["aa", "bb"])
    assert filtered_df.dtypes == docs_df.dtypes and [
        row.doc_id for row in filtered_df.collect()
    ] == [3, 3]


def test_unknown_script_gets_tied_scores_and_is_filtered_out(spark, model):
    docs_df = table(spark, [(0, "漢字")])
    assert_same_rows(model.predict(docs_df), [(0, "aa", 1 / 3)])
    assert model.keep_identified(docs_df).isEmpty()


def test_model_does_not_depend_on_partitioning(spark, model):
    refitted = fit_language_model(
        table(spark, labelled_rows()[::-1], SCHEMA).repartition(5)
    )
    assert refitted.temperature == model.temperature and np.allclose(
        refitted.weights, model.weights, atol=1e-6
    )


@pytest.mark.parametrize(
    "max_examples, n_languages, n_copies", [(20, 2, 5000), (50, 2, 5000), (1, 40, 0)]
)
def test_every_language_is_fitted_on_a_full_sample(
    spark, monkeypatch, max_examples, n_languages, n_copies
):
    rng = random.Random(6)
    sample_counts = Counter()
    vectorize = language_id._vectorize

    def vectorize_spy(sample_df, *args):
        sample_counts.update(
            label for label, _ in set(sample_df.select("label", "text").collect())
        )
        return vectorize(sample_df, *args)

    monkeypatch.setattr(language_id, "_vectorize", vectorize_spy)
    rows = [
        (n, random_text(rng, 10), f"l{lang:02}")
        for lang in range(n_languages)
        for n in range(30)
    ]
    fit_language_model(
        table(spark, rows + rows[:1] * n_copies, SCHEMA),
        LanguageParams(max_examples, feature_bits=10),
    )
    assert [sample_counts[label] for label in range(n_languages)] == [
        min(max_examples, 30)
    ] * n_languages


def test_stronger_l1_penalty_gives_a_sparser_model(spark, model):
    sparse = fit_language_model(
        table(spark, labelled_rows(), SCHEMA),
        LanguageParams(optimizer=FtrlParams(l1=0.3)),
    )
    assert 0 < np.count_nonzero(sparse.weights) < np.count_nonzero(model.weights) / 2


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = table(spark, [], SCHEMA)
    empty_model = fit_language_model(empty_df)
    assert empty_model.predict(empty_df).isEmpty()
    assert_same_rows(
        empty_model.predict(table(spark, [(0, "text")])), [(0, "und", 0.0)]
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions_df = queries.predicted_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("double")
    n, accuracy, confidence = (
        predictions_df.filter("held_out")
        .agg(count("*"), avg(is_correct), avg("score"))
        .first()
    )
    assert 1800 < n < 2200 and accuracy > 0.97 and abs(confidence - accuracy) < 0.02


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    path = str(tmp_path / "languages.npz")
    docs_df = table(spark, labelled_rows(), SCHEMA).drop("lang")
    model.save(spark, path)
    loaded = LanguageModel.load(spark, path)
    assert (loaded.languages, loaded.temperature, loaded.params) == (
        model.languages,
        model.temperature,
        model.params,
    )
    assert_same_rows(loaded.predict(docs_df), model.predict(docs_df))
    with pytest.raises(FileExistsError):
        loaded.save(spark, path)
