import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfhourly.llm import quality, queries, text_statistics
from halfhourly.llm.text_statistics import STATISTICS, compute_statistics
from halfhourly.operators.frames import literal_table
from halfhourly.sources.tables import table_path
from tests.llm.corpus import make_documents, generate_text, sample_rows, words


def generate_sentences(seed: int, n: int) -> str:
    sentences = (
        generate_text(1000 * seed + i, 5 + i % 9).capitalize() + "." for i in range(n)
    )
    return " ".join(sentences)


def generate_low_quality_text(seed: int, n: int) -> str:
    """Generate all-caps text, pipe-delimited text or one repeated word, depending on the seed."""
    tokens = words(seed, n)
    return ["!! ".join(tokens).upper(), " | ".join(tokens), f"{tokens[0]} " * n][
        seed % 3
    ]


TRAINING_ROWS = [(n, generate_sentences(n, 3 + n), 1) for n in range(120)]
TRAINING_ROWS += [
    (n, generate_low_quality_text(n, 8 * n - 930), 0) for n in range(120, 210)
]


def fit_model(spark, rows, extra_labels=(), settings=quality.QualitySettings()):
    stats_df = quality.with_statistics(make_documents(spark, [row[:2] for row in rows]))
    labels = [*((doc_id, label) for doc_id, _, label in rows), *extra_labels]
    labels = literal_table(spark, labels, "doc_id long, quality int")
    return quality.fit(stats_df, labels, settings)


def score_texts(model, *texts):
    return model.scores(compute_statistics(pa.array(texts, pa.string())))


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, TRAINING_ROWS)


def test_statistics_match_per_page_reference_counts(monkeypatch):
    monkeypatch.setattr(text_statistics, "_PAGES_AT_ONCE", 2)
    texts = [
        "One, two;  TWO two.\n3 $$ überlänge!",
        None,
        generate_sentences(1, 300),
        "",
        generate_low_quality_text(2, 3000),
    ]
    for text, row in zip(texts, compute_statistics(pa.array(texts)), strict=True):
        if not text:
            assert not row.any()
            continue
        data, actual = text.encode(), dict(zip(STATISTICS, row, strict=True))
        n = math.ceil(len(data) / 4096)
        pages = [data[i * len(data) // n : (i + 1) * len(data) // n] for i in range(n)]
        word_counts = [Counter(page.lower().split()) for page in pages]
        all_words = [word for counts in word_counts for word in counts.elements()]
        ratios = {
            "capitals": sum(map(str.isupper, text)) / len(text),
            "symbols": sum(c in "$|" for c in text) / len(text),
            "short_words": sum(len(word) <= 3 for word in all_words) / len(all_words),
            "long_words": sum(len(word) >= 8 for word in all_words) / len(all_words),
            "top_word": sum(max(counts.values()) for counts in word_counts)
            / len(all_words),
            "repeated_words": 1 - sum(map(len, word_counts)) / len(all_words),
        }
        assert {name: math.sin(actual[name]) ** 2 for name in ratios} == pytest.approx(
            ratios
        )
        assert actual["page_words"] == pytest.approx(math.log1p(len(all_words) / n))


def count_character_classes(text: str | bytes, *other_texts) -> dict[str, int]:
    counts = text_statistics._compute_counts(
        pa.array([text, *other_texts], pa.binary())
    )
    class_names = text_statistics._CHARACTER_CLASSES
    return {name: counts[name][0] for name in class_names if counts[name][0]}


@pytest.mark.parametrize(
    "text, counterpart",
    [
        ("ΠΡΟΣΟΧΉ, Привет É", "PROSOCH, Privet E"),
        ("你好，世界。好吗？好！一、二；", "ab,cd.ef?g!h,i;"),
        ("¿qué\u00a0٣٤؟ नमस्ते।", "?que 34? namaste."),
        ("😀€→█\ufffd𝐀", "*$>#&A"),
    ],
)
def test_non_ascii_character_classes_match_ascii_counterparts(text, counterpart):
    assert count_character_classes(text) == count_character_classes(counterpart)


def test_counts_characters_once_across_pages_and_ignores_invalid_utf8(monkeypatch):
    monkeypatch.setattr(text_statistics, "_PAGES_AT_ONCE", 2)
    expected = {"capitals": 5000, "full_stops": 5000, "symbols": 5000}
    assert count_character_classes("Ж。😀" * 5000) == expected
    # Synthetic invalid UTF-8: a lone lead byte, an out-of-range code point and a split character.
    assert count_character_classes(b"\xd0a\xf7\xbf\xbf\xbf\xd0", b"\x96", None) == {}


def test_scores_match_reference_formula(spark):
    pooling, shrinkage = 0.3, 0.2
    settings = quality.QualitySettings((pooling,), (shrinkage,))
    features = compute_statistics(pa.array([text for _, text, _ in TRAINING_ROWS]))
    is_good = np.array([label == 1 for *_, label in TRAINING_ROWS])

    def covariance(rows):
        return np.cov(rows.T, bias=True) + 1e-6 * np.eye(len(STATISTICS))

    classes = [features[~is_good], features[is_good]]
    pooled = sum((len(rows) + 1) * covariance(rows) for rows in classes) / (
        len(features) + 2
    )
    variances = np.diag(np.diag(covariance(features)))

    def log_joint(class_rows):
        mixed = (1 - pooling) * covariance(class_rows) + pooling * pooled
        scale = np.trace(np.linalg.inv(variances) @ mixed) / len(mixed)
        shrunk = (1 - shrinkage) * mixed + shrinkage * scale * variances
        centered = features - class_rows.mean(axis=0)
        distances = np.einsum("ij,jk,ik->i", centered, np.linalg.inv(shrunk), centered)
        return (
            math.log(len(class_rows) + 1)
            - (distances + np.linalg.slogdet(shrunk)[1]) / 2
        )

    model = fit_model(spark, TRAINING_ROWS, settings=settings)
    log_odds = (
        model.prior
        + model.good.log_density(features)
        - model.poor.log_density(features)
    )
    assert log_odds == pytest.approx(
        log_joint(classes[1]) - log_joint(classes[0]), rel=1e-6
    )
    assert model.scores(features) == pytest.approx(0.5 + np.tanh(log_odds / 2) / 2)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    truth = dict(sample_rows(medium_tables, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_tables).collect()
    assert len(rows) == len(sample_rows(medium_tables, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in truth
    }
    for label in (0, 1):
        assert (
            np.mean([held_out[n] == label for n in held_out if truth[n] == label])
            >= 0.9
        )

    flipped = [label ^ (doc_id in held_out) for doc_id, label in truth.items()]
    labels = pa.table({"doc_id": list(truth), "quality": flipped})
    pq.write_table(labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_tables, "documents"))
    rerun = dict(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun == pytest.approx({row.doc_id: row.score for row in rows}, abs=1e-6)


def test_prediction_is_length_independent_and_uses_full_text(model):
    book = generate_sentences(500, 12_000)
    prefix = generate_sentences(501, 100)
    predictions = (
        score_texts(
            model,
            book,
            generate_low_quality_text(502, 90_000),
            prefix,
            prefix + generate_low_quality_text(501, 9000),
        )
        >= 0.3
    )
    assert predictions.tolist() == [True, False, True, False]


def test_scores_all_edge_case_rows(spark, model):
    good_text = generate_sentences(300, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, good_text),
        (4, good_text),
        (4, good_text),
        (5, "𝄞" * 5000),
    ]
    extra_columns = ("statistics", "score", "predicted", "a.`b")
    scored_df = quality.with_quality_score(
        quality.with_statistics(make_documents(spark, rows, extra_columns)), model
    )
    actual = scored_df.collect()
    assert scored_df.columns == ["doc_id", "text", *extra_columns] and len(
        actual
    ) == len(rows)
    assert [row.score for row in actual] == pytest.approx(
        score_texts(model, *(r.text for r in actual))
    )
    assert [row.predicted for row in actual if row.text == good_text] == [1, 1, 1]
    assert quality.with_quality_score(
        quality.with_statistics(make_documents(spark, [])), model
    ).isEmpty()


def test_saved_model_streaming_scores_match_fitted_model(
    spark, model, tmp_path, monkeypatch
):
    model_dir, source, sink, checkpoint = (str(tmp_path / name) for name in "abcd")
    texts = [
        None,
        generate_sentences(300, 40),
        generate_low_quality_text(1, 50),
        generate_sentences(301, 9) + generate_low_quality_text(3, 4),
    ]
    make_documents(spark, enumerate(texts)).write.parquet(source)
    model.write(spark, model_dir)

    stream_df = spark.readStream.schema("doc_id long, text string").parquet(source)
    loaded_model = quality.Model.read(spark, model_dir)
    writer = quality.with_quality_score(
        quality.with_statistics(stream_df), loaded_model
    ).writeStream
    writer.trigger(availableNow=True).start(
        sink, checkpointLocation=checkpoint
    ).awaitTermination()
    actual = [row.score for row in spark.read.parquet(sink).orderBy("doc_id").collect()]
    assert actual == pytest.approx(score_texts(model, *texts))

    with pytest.raises(FileExistsError):
        model.write(spark, model_dir)
    monkeypatch.setattr(quality, "STATISTICS", STATISTICS[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        quality.Model.read(spark, model_dir)


def test_feature_contributions_fully_explain_log_odds_differences(model):
    features = compute_statistics(pa.array([text for _, text, _ in TRAINING_ROWS]))
    log_odds = model.good.log_density(features) - model.poor.log_density(features)
    assert np.ptp(log_odds + model.objections(features).sum(axis=1)) < 1e-4


def test_reason_identifies_statistic_that_lowers_score(spark, model):
    good_text = generate_sentences(300, 40)
    texts = [good_text.upper(), good_text.replace(".", ". $$$|"), None, ""]
    stats_df = quality.with_statistics(
        make_documents(spark, enumerate(texts), ("reason",))
    )
    reasons = dict(
        quality.with_reason(stats_df, model).select("doc_id", "reason").collect()
    )
    assert [reasons[0], reasons[1]] == ["capitals", "symbols"]
    assert reasons[2] == reasons[3] in STATISTICS
    neutral_model = quality.Model(model.good, model.good, 0, 0, 0)
    assert (
        quality.with_reason(stats_df, neutral_model)
        .where("reason IS NOT NULL")
        .isEmpty()
    )


def test_fit_ignores_invalid_labels_and_duplicate_rows(spark, model):
    noisy_labels = [(0, 1), (1, None), (2, 7), (None, 0), (999, 0), (150, 1)]
    refitted = fit_model(
        spark,
        [
            *TRAINING_ROWS,
            *TRAINING_ROWS[:9],
            (None, generate_low_quality_text(1, 50), 1),
        ],
        noisy_labels,
    )
    assert refitted.prior == model.prior
    assert refitted.good.mean == pytest.approx(model.good.mean)
    assert refitted.poor.mean == pytest.approx(model.poor.mean)


@pytest.mark.parametrize("n_good, expected", [(0, 1 / 2), (1, 2 / 3), (8, 9 / 10)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, n_good, expected):
    actual = score_texts(
        fit_model(spark, TRAINING_ROWS[:n_good]),
        None,
        generate_low_quality_text(1, 50),
        generate_sentences(1, 9),
    )
    assert actual == pytest.approx([expected] * 3)
