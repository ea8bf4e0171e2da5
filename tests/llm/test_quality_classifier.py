"""All texts in these tests are synthetic, and the low-quality content is intentional."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from retail_marts.functions.frames import create_local_df
from retail_marts.llm import passages, quality_classifier, queries
from retail_marts.llm.attention import GatedAttention
from retail_marts.llm.passages import extract_passage_features
from retail_marts.llm.quality_classifier import (
    QualityClassifier,
    train_quality_classifier,
)
from retail_marts.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import assert_same_rows


def generate_prose_with_uppercase(seed: int, in_a_row: int) -> str:
    """Generate prose with up to 140 scattered uppercase words plus `in_a_row` consecutive ones."""
    rng = random.Random(seed)
    words = generate_prose(seed, 700).split()
    start = rng.randrange(len(words) - in_a_row)
    uppercase_indices = {
        *rng.sample(range(len(words)), rng.randint(0, 140)),
        *range(start, start + in_a_row),
    }
    return " ".join(
        word.upper() if i in uppercase_indices else word for i, word in enumerate(words)
    )


TEXTS = {
    n: generate_prose_with_uppercase(n, in_a_row=0 if n % 3 else 48) for n in range(300)
}


@pytest.fixture(scope="module")
def labels(spark):
    return create_local_df(
        spark, [(n, int(n % 3 > 0), 0) for n in range(200)], SCHEMAS["labels"]
    )


@pytest.fixture(scope="module")
def classifier(spark, labels):
    return train_quality_classifier(make_documents_df(spark, TEXTS.items()), labels)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a", "A", "b", "é", "#", " ", " ", "\n"])).map(
            "".join
        )
    )
)
def test_passages_cover_text_and_features_match_reference(texts):
    offsets, features, starts = extract_passage_features(
        pa.array(texts, pa.string()), words_per_passage=3
    )
    for doc_index, text in enumerate(text or "" for text in texts):
        span = slice(*offsets[doc_index : doc_index + 2])
        chunks = [
            text[start:end]
            for start, end in zip(starts[span], [*starts[span][1:], None], strict=True)
        ]
        sizes = [len(words_of(chunk)) for chunk in chunks]
        assert (
            "".join(chunks) == text
            and sum(sizes) == len(words_of(text))
            and min(sizes) + 1 >= max(sizes) <= 3
        )

        words, offset = words_of(text.replace("A", "a")), 0
        for chunk, size, row in zip(chunks, sizes, features[span] ** 2, strict=True):
            expected = []
            for ngram_size in passages.NGRAM_SIZES:
                ngrams = [
                    words[max(end - ngram_size, 0) : end]
                    for end in range(1, len(words) + 1)
                ]
                expected.append(
                    sum(ngrams[i] in ngrams[:i] for i in range(offset, offset + size))
                    / max(size, 1)
                )
            offset += size
            assert row[: passages.N_STATISTICS][-5:] == pytest.approx(
                [*expected, size / 3], abs=1e-6
            )
            uppercase_count = sum(char in string.ascii_uppercase for char in chunk)
            assert row[2] == pytest.approx(
                uppercase_count / max(len(chunk.encode()), 1), abs=1e-6
            )


def test_network_matches_reference_scores_and_finite_difference_gradients():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(rng.normal(0, 0.4, param.shape) for param in GatedAttention.untrained(3, rng))
    )
    instances = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 5, 7])
    labels = np.array([1, 0, 1])

    def compute_reference_scores() -> np.ndarray:
        logits = []
        for bag in np.split(instances, offsets[1:-1]):
            encoded = [
                np.tanh(instance @ network.encoder + network.encoder_bias)
                for instance in bag
            ]
            gated = [
                np.tanh(h @ network.content) / (1 + np.exp(-h @ network.gate))
                for h in encoded
            ]
            pooled = np.average(
                encoded, axis=0, weights=[np.exp(g @ network.relevance) for g in gated]
            )
            logits.append(pooled @ network.head + network.head_bias[0])
        return 1 / (1 + np.exp(-np.array(logits)))

    def compute_perturbed_loss(
        weights: np.ndarray, index: tuple, delta: float
    ) -> float:
        weights[index] += delta
        loss = -np.log(np.abs(1 - labels - compute_reference_scores())).mean()
        weights[index] -= delta
        return loss

    assert network.score(instances, offsets)[0] == pytest.approx(
        compute_reference_scores()
    )
    for weights, gradients in zip(
        network, network.gradient(instances, offsets, labels), strict=True
    ):
        for index, gradient in np.ndenumerate(gradients):
            loss_diff = compute_perturbed_loss(
                weights, index, 1e-6
            ) - compute_perturbed_loss(weights, index, -1e-6)
            assert gradient == pytest.approx(loss_diff / 2e-6, abs=1e-7)


def test_attention_locates_low_quality_passage_within_document(spark, classifier):
    held_out = classifier.score(
        make_documents_df(spark, list(TEXTS.items())[200:])
    ).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 3 > 0) for row in held_out) >= 97

    def attends_to_uppercase(row) -> bool:
        ends = [*(passage.start for passage in row.passages[1:]), None]
        (start, _), end = max(
            zip(row.passages, ends, strict=True), key=lambda pair: pair[0].attention
        )
        return sum(word.isupper() for word in row.text[start:end].split()) >= 20

    assert (
        np.mean([attends_to_uppercase(row) for row in held_out if row.doc_id % 3 == 0])
        >= 0.9
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(
    spark, labels, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_gated_attention",
        lambda *sample: samples.append(sample),
    )
    df = make_documents_df(spark, TEXTS.items())
    train_quality_classifier(df, labels, max_examples=20)
    train_quality_classifier(
        df.union(df).repartition(5),
        labels.union(labels),
        max_examples=20,
        max_passages=60,
    )
    (features, offsets, *_), (capped_features, capped_offsets, *_) = samples
    assert len(offsets) == 21 and capped_offsets.tolist() == [0, 11, 22, 33, 44, 55]
    assert (capped_features == features[:55]).all()


def test_oversized_texts_and_hot_keys_do_not_dominate_sample(
    spark, labels, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_gated_attention",
        lambda *sample: samples.append(sample),
    )
    normal_rows = [(n, generate_prose(n, 100)) for n in range(20)]
    oversized_rows = [(n, generate_prose(n, 4000)) for n in range(20, 40)]
    hot_key_rows = [(40, generate_prose(n, 100)) for n in range(100)]
    train_quality_classifier(
        make_documents_df(spark, normal_rows + oversized_rows + hot_key_rows),
        labels,
        max_examples=50,
        max_passages=60,
    )
    assert np.diff(samples[0][1]).tolist() == [2] * 21


def test_passage_count_matches_extracted_passages(odd_documents):
    texts, counts = zip(
        *odd_documents.select("text", passages.passage_count(col("text"), 3)).collect(),
        strict=True
    )
    assert np.diff(
        extract_passage_features(pa.array(texts, pa.string()), 3).offsets
    ).tolist() == list(counts)


def test_save_and_load_preserve_scores(spark, classifier, tmp_path):
    path = str(tmp_path / "quality.json")
    model = QualityClassifier(classifier.network, words_per_passage=16)
    model.save(spark, path)
    df = make_documents_df(spark, list(TEXTS.items())[:5])
    assert (
        QualityClassifier.load(spark, path).score(df).collect()
        == model.score(df).collect()
    )
    with pytest.raises(FileExistsError):
        classifier.save(spark, path)

    QualityClassifier(GatedAttention.untrained(3, np.random.default_rng(0))).save(
        spark, path + ".other"
    )
    with pytest.raises(ValueError, match="takes 3 features"):
        QualityClassifier.load(spark, path + ".other")


def test_handles_edge_case_rows_and_empty_input(
    spark, classifier, odd_documents, no_documents
):
    scored_df = classifier.score(odd_documents)
    assert scored_df.columns == odd_documents.columns
    per_doc_features = [
        extract_passage_features(pa.array([text], pa.string()))
        for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        float(classifier.network.score(features, offsets)[0][0])
        for offsets, features, _ in per_doc_features
    ]
    rows = scored_df.collect()
    assert_same_rows(
        [(row.doc_id, row.score) for row in rows],
        list(zip((n for n, _ in EDGE_CASE_ROWS), expected)),
    )
    assert max(row.passages[-1].start for row in rows) > len(LONG_TEXT) - 1000
    assert classifier.score(no_documents).isEmpty()

    dirty_labels = [
        (1, 0, 0),
        (4, 1, None),
        (6, 1, 0),
        (6, 0, 0),
        (7, None, 0),
        (5, 2, 0),
        (None, 1, 0),
        (99, 1, 0),
    ]
    dirty_labels = create_local_df(spark, dirty_labels, SCHEMAS["labels"])
    scores = dict(
        train_quality_classifier(odd_documents, dirty_labels)
        .score(odd_documents)["doc_id", "score"]
        .collect()
    )
    assert max(scores[1], scores[6]) < 0.5 < scores[4]
    untrained = train_quality_classifier(no_documents, dirty_labels)
    assert {row.score for row in untrained.score(odd_documents).collect()} == {0.5}


def test_query_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir)
    labelled_df = read_corpus_table(spark, data_dir, "labels").join(scored_df, "doc_id")
    assert (
        labelled_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        >= 0.97
    )

    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality", "toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, data_dir, "documents")["doc_id", "text"].write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored_df)
