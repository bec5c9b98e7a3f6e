"""Classifier tests, including held-out accuracy. All abusive sentences here are synthetic."""

import random
import zlib

import numpy as np
import pytest

from millrace.llm.boosting import BoostedTrees, IsotonicCurve
from millrace.llm.convnet import ForwardPass, Weights
from millrace.llm.labels import TrainingSample, training_sample
from millrace.llm.plans import quality_scores, toxicity_scores
from millrace.llm.quality import QualityModel, remove_poor, score_quality
from millrace.llm.texts import TextBatch
from millrace.llm.toxicity import ToxicityModel, remove_toxic, score_toxicity
from tests.llm.support import (
    TABLE_SCHEMAS,
    documents,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_training_sample(positive: list[str], negative: list[str]) -> TrainingSample:
    labels = np.arange(len(positive) + len(negative)) < len(positive)
    return TrainingSample(
        TextBatch.of(positive + negative), labels, np.ones(len(labels))
    )


def generate_texts_with_phrases(*phrases: str, count: int = 60) -> list[str]:
    rng = random.Random(str(phrases))
    return [
        f"{generate_text(rng, 15)} {rng.choice(phrases)} {generate_text(rng, 15)}"
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def toxicity_model() -> ToxicityModel:
    slang = [f"grxk{a} and grxk{b}" for a in "abcdef" for b in "ghijkl"]
    toxic_texts = generate_texts_with_phrases(
        "stupid idiot", "pathetic loser"
    ) + generate_texts_with_phrases(*slang)
    return ToxicityModel.fit(
        make_training_sample(toxic_texts, generate_texts_with_phrases("", count=200))
    )


@pytest.fixture(scope="module")
def quality_model() -> QualityModel:
    clean_texts = [
        generate_text(random.Random(size), size) for size in range(5, 600, 5)
    ]
    return QualityModel.fit(
        make_training_sample(clean_texts, [f"{text} ###$$$" for text in clean_texts]),
        steps=150,
    )


@pytest.mark.parametrize(
    ("plan", "column", "least_recall"),
    [(quality_scores, 1, 0.98), (toxicity_scores, 2, 0.85)],
)
def test_held_out_accuracy(spark, data_dir, plan, column, least_recall):
    corpus = str(data_dir / "sf0.1")
    labels = {row[0]: row[column] for row in stored_rows(corpus, "labels")}
    rows = collect_rows(plan(spark, corpus).filter("held_out"))
    labeled_predictions = [
        (labels[doc_id], predicted)
        for doc_id, *_, predicted in rows
        if doc_id in labels
    ]
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if label])
        >= least_recall
    )
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if not label])
        <= 0.03
    )


@pytest.mark.parametrize(
    ("plan", "threshold"), [(quality_scores, 0.5), (toxicity_scores, 0.7)]
)
@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_scores_every_document_with_few_or_no_labels(
    spark, request, corpus, plan, threshold
):
    corpus = request.getfixturevalue(corpus)
    rows = sorted(collect_rows(plan(spark, corpus)))
    doc_ids = sorted(doc_id for doc_id, _ in stored_rows(corpus, "documents"))
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in doc_ids
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in rows
    )


def test_training_sample_is_bounded_and_excludes_held_out_labels(spark):
    docs_df = documents(
        spark, [(n, f"{n:04}") for n in range(300)] * 2 + [(None, "9999")]
    )
    labels = [(n, None, [0, 0, 1, None, 5][n % 5]) for n in range(400)] + [(None, 1, 1)]
    inputs = (
        with_conflicting_columns(docs_df),
        create_df(spark, labels * 2, TABLE_SCHEMAS["labels"]),
        "toxic",
    )
    eligible_ids = [n for n in range(300) if n % 5 < 3 and not is_held_out(n)]
    assert sorted(map(int, training_sample(*inputs).texts)) == eligible_ids
    for limit in ({"max_rows": 10}, {"max_bytes": 43}):
        sample = training_sample(*inputs, **limit)
        assert [int(text) % 5 == 2 for text in sample.texts] == sample.labels.tolist()
        assert (len(sample.texts), sample.labels.sum()) == (20, 10)
        assert sample.weights.sum() == pytest.approx(len(eligible_ids))


def test_detects_unseen_inflections_and_obfuscated_words(toxicity_model):
    phrases = ("grxkz or grxkyy", "STUP1D id!ot!!", "a kind reply")
    texts = TextBatch.of(
        generate_texts_with_phrases(phrase, count=1)[0] for phrase in phrases
    )
    assert (toxicity_model.predict(texts) >= 0.7).tolist() == [True, True, False]


def test_toxicity_model_learns_proximity_to_second_person_pronoun():
    targeted = "you are an idiot a b c d e f"
    untargeted = "you a b c d e f are an idiot"
    model = ToxicityModel.fit(
        make_training_sample(
            generate_texts_with_phrases(targeted),
            generate_texts_with_phrases(untargeted),
        )
    )
    assert (
        model.predict(
            TextBatch.of(generate_texts_with_phrases(targeted + " x", count=5))
        ).min()
        > 0.9
    )
    assert (
        model.predict(TextBatch.of(["you", f"idiot {'a ' * 39}", untargeted])).max()
        < 0.1
    )


def test_quality_model_detects_noise_at_any_position(quality_model):
    text = generate_text(random.Random(0), 700)
    noisy_texts = [
        f"{text[:pos]} ###$$$ {text[pos:]}" for pos in (0, *range(50, 70), len(text))
    ]
    assert quality_model.predict(TextBatch.of([text]))[0] > 0.5
    assert quality_model.predict(TextBatch.of(noisy_texts)).max() < 0.5


@pytest.mark.parametrize(
    ("model", "score", "remove", "stays"),
    [
        ("toxicity_model", score_toxicity, remove_toxic, lambda score: score < 0.7),
        ("quality_model", score_quality, remove_poor, lambda score: score >= 0.5),
    ],
    ids=["toxicity", "quality"],
)
def test_edge_case_rows_are_scored_independently_of_batch(
    spark, request, model, score, remove, stays
):
    model, rows = request.getfixturevalue(model), [
        *make_edge_case_documents(),
        (50, "stupid idiot ###$$$"),
    ]
    unbatched_scores = {
        text: model.predict(TextBatch.of([text]))[0] for _, text in rows
    }
    docs_df = with_conflicting_columns(documents(spark, rows).coalesce(1))
    scores = [value for _, value in collect_rows(score(docs_df, model))]
    assert scores == pytest.approx(
        [unbatched_scores[text] for _, text in rows], abs=1e-4
    )
    filtered_df = remove(docs_df, model)
    assert_rows_equal(
        filtered_df,
        [row for row in collect_rows(docs_df) if stays(unbatched_scores[row[1]])],
    )
    assert unbatched_scores[None] == unbatched_scores[""]
    assert not stays(unbatched_scores[rows[-1][1]])
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_models_reject_nothing_when_a_training_class_is_missing():
    for sample in (
        make_training_sample([], []),
        make_training_sample(["a"], []),
        make_training_sample([], ["a"]),
    ):
        assert ToxicityModel.fit(sample).predict(TextBatch.of(["idiot"])) == [0]
        assert QualityModel.fit(sample).predict(TextBatch.of(["###"])) == [1]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 2] > 0.3)
    trees = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert np.mean((trees.margins(features[2_000:]) > 0) == labels[2_000:]) > 0.98


def test_isotonic_curve_pools_adjacent_violators_by_weight():
    margins, labels, weights = np.array(
        [[1, 2, 3, 3, 4], [0, 1, 0, 1, 1], [1, 1, 6, 1, 1]]
    )
    curve = IsotonicCurve.fit(margins, labels, weights)
    assert curve(np.array([0, 2, 3, 3.5, 9])).tolist() == [0, 0.25, 0.25, 0.625, 1]


def test_convnet_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1, 0])
    weights = Weights(*(param.astype(float) for param in Weights.random(rng)))
    texts = TextBatch.of(
        ["", "short", generate_text(random.Random(0), 900), "abab " * 60]
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = weights._replace(**{name: getattr(weights, name) + delta})
        return -np.log(
            np.abs(1 - labels - ForwardPass.of(perturbed, texts).chances)
        ).mean()

    for name, grad in ForwardPass.of(weights, texts).gradient(labels)._asdict().items():
        step = rng.normal(0, 1e-7, grad.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * np.sum(grad * step), 1e-3
        )
