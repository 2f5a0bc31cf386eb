import numpy as np
import pytest

from bestiary.llm import byte_cnn, queries
from bestiary.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.helpers import row_multiset, collect_tuples
from tests.llm.corpus import documents, write_tables, generate_text

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"low": "abcdef", "high": "uvwxyz", "greek": "αβγδεζ"}


def generate_language_text(language, count=40, seed=0):
    return generate_text(count, seed, letters=ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_language_text(lang, seed=doc_id), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 5 + ["low"] * 300)
    ]
    return fit_language_model(
        documents(spark, [*rows, (None, None, "lost"), (1, "abc", None)]),
        max_rows=30,
        steps=80,
    )


def test_model_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir)
    held_out_df = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    ).filter("held_out")
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 150 and accuracy > 0.98


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    docs = documents(
        spark,
        [
            (doc_id, generate_language_text("low", seed=doc_id))
            for doc_id in [None, *range(40)]
        ],
    )
    labelled_df = docs.selectExpr(
        "doc_id", "text", f"if({queries.TRAINING_FILTER}, 'seen', 'unseen') AS lang"
    )
    predictions_df = queries.document_languages(
        spark, write_tables(tmp_path, documents=labelled_df)
    )
    assert row_multiset(
        predictions_df.select("held_out", "lang_pred").distinct()
    ) == row_multiset([(True, "seen"), (False, "seen")])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = tuple(rng.normal(size=(width, 257, 3)) for width in (1, 3))
    network = byte_cnn.ByteCnn(
        ("a", "b"), filters, rng.normal(0, 0.1, (6, 2)), np.zeros(2)
    )
    text = bytes(rng.integers(97, 123, byte_cnn.WINDOW, np.uint8))
    gradients = network.gradients(np.frombuffer(text, np.uint8)[:, None], np.array([1]))
    for weights, gradient in zip(network.parameters(), gradients):
        base_loss = -np.log(network.probabilities([text])[0, 1])
        delta = rng.normal(0, 1e-7, weights.shape)
        weights += delta
        assert -np.log(
            network.probabilities([text])[0, 1]
        ) - base_loss == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_handles_edge_cases_and_rare_languages(spark, model):
    expected = {
        None: "und",
        "": "und",
        "12 + 3 = 15 ☃": "und",
        "β": "greek",
        generate_language_text("high").upper(): "high",
        f"{generate_language_text('low', 20_000)} {generate_language_text('greek', 100_000)}": "greek",
    }
    predictions_df = identify_languages(
        documents(spark, [(None, text) for text in expected] * 2), model
    )
    rows = collect_tuples(predictions_df.select("text", "lang_pred", "score"))
    assert len(set(rows)) == len(expected) == len(rows) / 2
    assert {text: language for text, language, _ in rows} == expected
    assert all(
        score == 0 if language == "und" else 1 / 3 < score <= 1
        for _, language, score in rows
    )


def test_filter_drops_only_texts_without_a_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_language_text(lang, 2_000).encode()[:6_000].decode(errors="ignore")
        for lang in ALPHABETS
    )
    docs = documents(
        spark,
        [
            (1, generate_language_text("low")),
            (2, None),
            (3, "123"),
            (4, mixed_text),
            (5, mixed_text[:12_000]),
        ],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df.select("doc_id", "score")) == row_multiset(
        [(1, "extra"), (5, "extra")]
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(1, "some text"), (2, "123")])
    untrained_model = fit_language_model(docs)
    assert collect_tuples(
        identify_languages(docs, untrained_model)
        .select("lang_pred", "score")
        .distinct()
    ) == [("und", 0.0)]
    assert collect_tuples(
        filter_by_language_score(docs, untrained_model).select("doc_id")
    ) == [(1,)]
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
