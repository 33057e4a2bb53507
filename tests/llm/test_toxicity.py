import math
import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from halfhourly.llm import queries, toxicity
from halfhourly.operators.frames import literal_table
from tests.llm.corpus import make_documents, generate_text, sample_rows, words


def make_labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def generate_text_with_phrase(seed: int, phrase: str) -> str:
    tokens = words(seed, 40)
    tokens.insert(random.Random(seed).randrange(40), phrase)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic data: the same two words are toxic only in one order, with any word between them.
    phrases = ["grub {} you", "you {} grub"]
    rows = [
        (n, generate_text_with_phrase(n, phrases[n % 2].format(f"w{n}")))
        for n in range(600)
    ]
    labels = [(n, n % 2) for n in range(600)] + [
        (0, None),
        (1, 7),
        (None, 1),
        (9999, 1),
    ]
    return toxicity.fit(
        make_documents(spark, rows + rows[:5]), make_labels(spark, labels)
    )


def test_skip_grams_capture_word_order(spark, model):
    rows = [
        (0, generate_text_with_phrase(1000, "Grub, said you")),
        (1, generate_text_with_phrase(1001, "YOU little grub!")),
    ]
    scored_df = toxicity.with_toxicity(make_documents(spark, rows), model)
    assert {row.doc_id: row.predicted for row in scored_df.collect()} == {0: 0, 1: 1}


def test_weights_are_sparse(model):
    assert 0 < len(model.weights) < 100
    assert np.all(np.diff(model.hashes.astype(np.int64)) > 0)


def test_scores_edge_case_rows_and_uses_full_text(spark, model):
    long_text = "quiet " * 300_000 + "you big grub"
    rows = [(1, None), (2, ""), (None, "..."), (4, long_text), (4, long_text)]
    actual = toxicity.with_toxicity(
        make_documents(spark, rows, ("score", "draw")), model
    ).collect()
    baseline_score = 1 / (1 + np.exp(-model.bias))
    assert [row.score for row in actual if row.doc_id != 4] == pytest.approx(
        [baseline_score] * 3
    )
    assert [(row.predicted, row.draw) for row in actual if row.doc_id == 4] == [
        (1, "draw")
    ] * 2


def reference_ftrl(rows, labels, scales, settings):
    """Run FTRL-Proximal (Algorithm 1 of the paper) one coordinate at a time."""
    z, n = [0.0] * len(scales), [0.0] * len(scales)
    bias = math.log((sum(labels) + 1) / (labels.count(0) + 9))
    bias_n = 0.0

    def compute_weight(i, epoch):
        if abs(z[i]) <= epoch * settings.l1:
            return 0.0
        denominator = (
            settings.beta + math.sqrt(n[i])
        ) / settings.alpha + epoch * settings.l2
        return -(z[i] - math.copysign(epoch * settings.l1, z[i])) / denominator

    rng = np.random.default_rng(0)
    for epoch in range(1, settings.epochs + 1):
        for row_index in rng.permutation(len(rows)):
            x = {
                i: scales[i] * count for i, count in zip(*rows[row_index], strict=True)
            }
            w = {i: compute_weight(i, epoch) for i in x}
            error = (
                1 / (1 + math.exp(-bias - sum(w[i] * x[i] for i in x)))
                - labels[row_index]
            )
            for i in x:
                g = error * x[i]
                z[i] += (
                    g
                    - (math.sqrt(n[i] + g * g) - math.sqrt(n[i]))
                    / settings.alpha
                    * w[i]
                )
                n[i] += g * g
            bias_n += error * error
            bias -= settings.alpha * error / (settings.beta + math.sqrt(bias_n))
    return [compute_weight(i, settings.epochs) for i in range(len(scales))], bias


def test_weights_match_reference_ftrl():
    rng = np.random.default_rng(1)
    settings = toxicity.Settings(min_steps=0)
    rows = [(rng.permutation(40)[:6], rng.integers(1, 3, 6)) for _ in range(150)]
    labels = [int(min(indices) < 2) for indices, _ in rows]
    scales = rng.uniform(0.1, 1, 40)
    weights, bias = toxicity._ftrl_proximal(rows, labels, scales, settings)
    expected_weights, expected_bias = reference_ftrl(rows, labels, scales, settings)
    assert [*weights, bias] == pytest.approx([*expected_weights, expected_bias])
    assert 2 <= np.count_nonzero(weights) < 40


def test_sample_corpus_scores_match_sliding_window_reference(spark, small_tables):
    docs = queries.read(spark, small_tables, "documents")
    fitted = queries.fit_toxicity_model(spark, docs, small_tables)
    weights = dict(zip(fitted.hashes.tolist(), fitted.weights, strict=True))

    def reference_score(text):
        word_features = fitted.features.of(pa.array([text]))[0].reshape(
            -1, fitted.features.per_word
        )
        last_start = max(len(word_features) - 512, 0)
        windows = (
            word_features[i : i + 512] for i in [*range(0, last_start, 256), last_start]
        )
        window_counts = (Counter(window.ravel().tolist()) for window in windows)
        max_score = max(
            sum(weights.get(f, 0) * min(n, 2) for f, n in counts.items())
            for counts in window_counts
        )
        odds = math.exp(fitted.bias + max_score) / (1 + last_start / 512)
        return odds / (1 + odds)

    actual = dict(
        queries.toxicity_scores(spark, small_tables).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(
        {row.doc_id: reference_score(row.text) for row in docs.collect()}
    )


def test_long_documents_do_not_inflate_false_positives_or_mask_toxic_passages(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = queries.read(spark, data_dir, "documents")
    held_out_df = docs.join(queries.read(spark, data_dir, "labels"), "doc_id").where(
        queries.is_held_out()
    )
    rows = sorted(held_out_df.select("doc_id", "toxic", "text").collect())
    clean_texts = [row.text for row in rows if not row.toxic]
    toxic_passage = " ".join(
        sorted((row.text for row in rows if row.toxic), key=len)[:3]
    )
    long_texts = [
        "\n".join(random.Random(n).sample(clean_texts, 400))[:500_000]
        for n in range(20)
    ]
    long_texts += [
        f"{text[:250_000]} {toxic_passage} {text[250_000:]}" for text in long_texts
    ]

    fitted = queries.fit_toxicity_model(spark, docs, data_dir)
    scored_df = toxicity.with_toxicity(
        make_documents(spark, enumerate(long_texts)), fitted
    )
    flagged = {
        row.doc_id
        for row in scored_df.where("predicted = 1").select("doc_id").collect()
    }
    assert len(flagged & {*range(20)}) <= 1 and flagged >= {*range(20, 40)}


def test_predicts_non_toxic_when_fitted_without_labels(spark):
    docs = make_documents(spark, [(1, generate_text(1, 20))])
    model = toxicity.fit(docs, make_labels(spark, []))
    assert toxicity.with_toxicity(docs, model).first().predicted == 0
    assert toxicity.with_toxicity(make_documents(spark, []), model).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents(
        spark, [(n, f"only{n} " + ["fine", "grub"][n % 2]) for n in range(200)]
    )
    labels_df = make_labels(spark, [(n, n % 2) for n in range(200)])
    unigrams = toxicity.Features(shapes=((0,),), stem_bytes=())
    settings = toxicity.Settings(unigrams, l1=0, min_rows=1, max_rows=30, min_steps=0)
    baseline, repartitioned = (
        toxicity.fit(df, labels_df, settings) for df in (docs, docs.repartition(7))
    )
    assert len(baseline.weights) == 30 + 2
    assert np.array_equal(baseline.weights, repartitioned.weights)
    assert (
        len(toxicity.fit(docs, labels_df, replace(settings, max_bytes=50)).weights)
        == 5 + 2
    )


def test_small_training_set_meets_recall_and_precision_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = sample_rows(data_dir, "labels", "doc_id", "toxic")
    random.Random(0).shuffle(truth)
    docs = queries.read(spark, data_dir, "documents")
    held_out = dict(truth[400:])
    scored_df = toxicity.with_toxicity(
        docs, toxicity.fit(docs, make_labels(spark, truth[:400]))
    )
    pairs = [
        (held_out.get(n), predicted)
        for n, predicted in scored_df.select("doc_id", "predicted").collect()
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos / (true_pos + false_neg) > 0.75
    assert true_pos / (true_pos + false_pos) > 0.85


def test_held_out_predictions_meet_recall_and_precision_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = dict(sample_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    pairs = [
        (truth[row.doc_id], row.predicted) for row in scored_rows if row.doc_id in truth
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos / (true_pos + false_neg) > 0.85
    assert true_pos / (true_pos + false_pos) > 0.9
