import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from retail_marts.functions.frames import create_local_df
from retail_marts.llm import mixing, queries, topics
from retail_marts.llm.mixing import (
    OTHER,
    fit_mixture,
    mix_documents,
    profile_documents,
    tempered_targets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES
from tests.support import assert_same_rows, collect_tuples

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "source": {"web": 4, "books": 4, OTHER: 2},
    "lang": {"en": 1, "fr": 1},
    "topic": {"law": 0.3, "art": 0.7},
}


@pytest.fixture(scope="module")
def profile(spark):
    """Build a profile where language and length depend on source, so one raking pass cannot meet all targets."""
    rng, rows = random.Random(0), []
    for doc_id in range(40_000):
        source = rng.choices(["web", "books", "forum", None], [14, 3, 2, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "fr"
        n_tokens = rng.randint(1, 900 if source == "books" else 300)
        rows.append((doc_id, source, lang, rng.choice(["law", "art"]), n_tokens))
    return create_local_df(spark, rows, PROFILE_SCHEMA)


def compute_shares(df, dimension: str, weight: str) -> dict:
    totals = dict(df.groupBy(expr(dimension)).agg(expr(f"sum({weight})")).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def reference_raking_probabilities(rows: list[dict], targets: dict) -> list[float]:
    """Return each row's sampling probability for the largest sample that meets the targets."""
    factors = [1.0] * len(rows)
    for _ in range(60):
        for dimension, weights in reversed(targets.items()):
            totals = Counter()
            for row, factor in zip(rows, factors, strict=True):
                totals[row[dimension]] += factor * row["n_tokens"]
            factors = [
                f * weights[row[dimension]] / totals[row[dimension]]
                for row, f in zip(rows, factors)
            ]
    max_factor = max(factors)
    return [factor / max_factor for factor in factors]


def test_expected_and_sampled_tokens_meet_all_targets(profile):
    draws_df = fit_mixture(profile, TARGETS).draw(profile)
    expected_shares = {
        "nullif(source, 'forum')": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "fr": 0.5},
    }
    for dimension, target in (expected_shares | {"topic": TARGETS["topic"]}).items():
        assert compute_shares(
            draws_df, dimension, "n_tokens * probability"
        ) == pytest.approx(target, abs=1e-8)
        assert compute_shares(
            draws_df.filter("sampled"), dimension, "n_tokens"
        ) == pytest.approx(target, abs=0.015)
    assert draws_df.agg(F.max("probability")).first()[0] == pytest.approx(1)


def test_sample_meets_token_budget_and_is_deterministic_per_seed(profile):
    mixture = fit_mixture(profile, TARGETS, token_budget=1_000_000)
    sample_df = mixture.sample(profile)
    assert sample_df.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        1_000_000, rel=0.05
    )
    assert sample_df.exceptAll(mixture.sample(profile.repartition(7))).isEmpty()
    assert not sample_df.exceptAll(mixture.sample(profile, seed=1)).isEmpty()


def test_probabilities_match_reference_raking(profile):
    rows = [row.asDict() for row in profile.limit(1500).collect()]
    pooled_rows = [
        {
            **row,
            "source": row["source"] if row["source"] in TARGETS["source"] else OTHER,
        }
        for row in rows
    ]
    draws_df = fit_mixture(profile.limit(1500), TARGETS, scarce_share=0).draw(
        profile.limit(1500)
    )
    expected = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_raking_probabilities(pooled_rows, TARGETS),
            strict=True,
        )
    )
    assert dict(draws_df["doc_id", "probability"].collect()) == pytest.approx(
        expected, abs=1e-7
    )


def test_meets_per_source_targets_at_high_cardinality(spark, monkeypatch):
    rng = random.Random(0)
    cells = [
        (f"site {n}", lang, topic)
        for n in range(1000)
        for lang in ("en", None)
        for topic in ("law", "art")
    ]
    profile_df = create_local_df(
        spark,
        [(n, *cell, rng.randint(20, 50 + n)) for n, cell in enumerate(cells)],
        PROFILE_SCHEMA,
    )
    draws_df = fit_mixture(
        profile_df, tempered_targets(profile_df), scarce_share=0
    ).draw(profile_df)
    sqrt_shares = {
        source: share**0.5
        for source, share in compute_shares(profile_df, "source", "n_tokens").items()
    }
    total = sum(sqrt_shares.values())
    assert compute_shares(
        draws_df, "source", "n_tokens * probability"
    ) == pytest.approx({s: sqrt_shares[s] / total for s in sqrt_shares})

    monkeypatch.setattr(mixing, "MAX_CELLS", 3999)
    with pytest.raises(ValueError, match="pool its rare values"):
        tempered_targets(profile_df)
    assert fit_mixture(profile_df, {"source": {"site 999": 1, OTHER: 99}}).gap < 1e-9


def test_rejects_invalid_targets_and_logs_conflicting_targets(spark, caplog):
    rows = [
        (1, "a", "en", None, 10),
        (2, "b", "fr", None, 30),
        (3, "c", "en", None, 5),
        (4, "a", "en", None, None),
    ]
    profile_df = create_local_df(spark, rows, PROFILE_SCHEMA)
    with pytest.raises(ValueError, match="'source' have no target"):
        fit_mixture(profile_df, {"source": {"a": 1, "b": 1}})
    mixture = fit_mixture(
        profile_df,
        {"source": {"a": 1, "b": 1, "absent": 5, OTHER: 0}, "lang": {"en": 3, "fr": 1}},
    )
    assert_same_rows(
        mixture.draw(profile_df).select("doc_id", "probability"),
        [(1, 1.0), (2, 1 / 3), (3, 0.0), (4, 1.0)],
    )
    assert mixture.gap == pytest.approx(0.25) and "cannot all be met" in caplog.text
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(profile_df, {"source": {"a": -1}})


def test_tempering_caps_upweighting_of_rare_values(spark):
    rows = [
        (1, "heavy", "en", "art", 1_000_000),
        (2, "light", "en", "art", 40_000),
        (3, "stray", "en", "art", 100),
    ]
    targets = tempered_targets(
        create_local_df(spark, rows, PROFILE_SCHEMA), {"source": 0.5}
    )
    assert targets["source"] == pytest.approx(
        {"heavy": 1000, "light": 200, "stray": 10 * 100 / 1000}
    )


@pytest.mark.parametrize("stray", [("stray", "en"), ("web", "xx"), ("stray", "xx")])
def test_outlier_row_does_not_shrink_sample(spark, profile, stray):
    def compute_expected_tokens(df) -> float:
        draws_df = fit_mixture(df, tempered_targets(df)).draw(df)
        return draws_df.selectExpr("sum(n_tokens * probability)").first()[0]

    with_outlier_df = profile.union(
        create_local_df(spark, [(-1, *stray, "art", 4)], PROFILE_SCHEMA)
    )
    assert compute_expected_tokens(with_outlier_df) == pytest.approx(
        compute_expected_tokens(profile), rel=1e-3
    )


def test_other_cells_compensate_for_saturated_cell(spark):
    cells = [("a", "en", 10**6), ("a", "fr", 10**5), ("b", "en", 10**5), ("b", "fr", 1)]
    df = create_local_df(
        spark,
        [(n, source, lang, None, size) for n, (source, lang, size) in enumerate(cells)],
        PROFILE_SCHEMA,
    )
    targets = {"source": {"a": 0.7, "b": 0.3}, "lang": {"en": 0.7, "fr": 0.3}}
    strict, lenient = (
        fit_mixture(df, targets, scarce_share=share) for share in (0, 1e-3)
    )
    assert (
        lenient.probabilities["b", "fr"] == 1
        and max(lenient.probabilities.values()) <= 1
    )
    assert lenient.probabilities["a", "en"] > 7 * strict.probabilities["a", "en"]
    assert strict.gap < 1e-8 and lenient.gap < 1e-4
    budgeted = fit_mixture(df, targets, token_budget=200_000)
    assert budgeted.probabilities["b", "fr"] == 1 and budgeted.gap < 1e-8
    assert fit_mixture(df, targets, token_budget=0).sample(df).isEmpty()


def test_recovers_synthetic_topics_across_languages_and_partitionings(
    spark, monkeypatch
):
    rng = random.Random(0)
    vocab = {
        name: ["".join(rng.choices(SYLLABLES, k=5)) for _ in range(150)]
        for name in ("en", "fr", *range(4))
    }
    true_topics = {
        doc_id: rng.choices(range(4), [8, 4, 2, 1])[0] for doc_id in range(2000)
    }
    rows = [
        (
            doc_id,
            " ".join(rng.choices(vocab[lang], k=150) + rng.choices(vocab[topic], k=40)),
            lang,
            "web",
        )
        for doc_id, topic in true_topics.items()
        for lang in [("en", "fr")[doc_id % 2]]
    ]
    documents_df = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    monkeypatch.setattr(topics, "SEEDING_DOCUMENTS", len(rows) // 2)
    profile_df = profile_documents(documents_df, n_topics=4)
    top_pairs = Counter(
        (true_topics[doc_id], topic)
        for doc_id, topic in collect_tuples(profile_df["doc_id", "topic"])
    ).most_common(4)
    assert len({topic for (_, topic), _ in top_pairs}) == 4 and sum(
        count for _, count in top_pairs
    ) >= 0.99 * len(rows)
    assert_same_rows(
        profile_documents(documents_df.repartition(3), n_topics=4), profile_df
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, library):
    profile_df = profile_documents(odd_documents)
    assert_same_rows(
        profile_df.select("doc_id", "n_tokens"),
        [(n, len(library.encode(t or ""))) for n, t in EDGE_CASE_ROWS],
    )

    targets = tempered_targets(profile_df, {"source": 0.5})
    mixture = fit_mixture(profile_df, targets, scarce_share=0)
    rows = [row.asDict() for row in profile_df.collect()]
    draws_df = mixture.draw(odd_documents)
    expected = [
        (row["doc_id"], prob)
        for row, prob in zip(
            rows, reference_raking_probabilities(rows, targets), strict=True
        )
    ]
    assert_same_rows(draws_df["doc_id", "probability"], expected)
    expected_sample_df = draws_df.filter("sampled").drop("probability", "sampled")
    assert_same_rows(
        mixture.sample(odd_documents).drop("probability"), expected_sample_df
    )
    sampled_ids = {
        row.doc_id
        for row in fit_mixture(profile_df, targets).sample(profile_df).collect()
    }
    assert_same_rows(
        mix_documents(odd_documents, targets),
        [row for row in collect_tuples(odd_documents) if row[0] in sampled_ids],
    )

    empty_profile_df = profile_documents(no_documents)
    assert (
        fit_mixture(empty_profile_df, tempered_targets(empty_profile_df))
        .draw(empty_profile_df)
        .isEmpty()
    )


def test_query_flattens_source_distribution(spark, small_data):
    draws_df = queries.source_mixture(spark, small_data)
    sqrt_shares = {
        source: share**0.5
        for source, share in compute_shares(draws_df, "source", "n_tokens").items()
    }
    expected_shares = {
        source: weight / sum(sqrt_shares.values())
        for source, weight in sqrt_shares.items()
    }
    assert compute_shares(
        draws_df, "source", "n_tokens * probability"
    ) == pytest.approx(expected_shares)
