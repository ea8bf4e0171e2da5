import random
from collections import Counter

import numpy as np
import pytest

from retail_marts.functions.frames import create_local_df
from retail_marts.llm import queries
from retail_marts.llm.decision_list import Condition, Rule, learn_rules
from retail_marts.llm.quality import (
    evaluate_quality,
    drop_low_quality_documents,
    learn_quality_rules,
)
from retail_marts.llm.tables import read_corpus_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import assert_same_rows, collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\x0b",
        "#&",
        "<😀|",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + n % 9], k=n)) for n in range(300)]
    phrase = "1 2 3 4 5 6 7 8 9"
    fillers = [f"w{n}" for n in range(42)]
    texts += [" ".join([phrase, *fillers[:count], phrase]) for count in (41, 42)]
    texts += [" ".join(fillers[:count]) for count in (19, 20)] + ["x " * 8, "x " * 9]
    metrics_df = evaluate_quality(
        make_documents_df(spark, enumerate(texts)), []
    ).select(*BASE_COLUMNS)
    expected = [reference_quality_metrics(*row) for row in enumerate(texts)]
    assert [row[-1] for row in expected[300:304]] == [True, False, True, False]
    assert_same_rows(metrics_df, expected)


def test_learner_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("x", "y", "z", "noise")}
    true_labels = ((features["x"] > 0.7) & (features["y"] <= 0.4)) | (
        features["z"] > 0.9
    )
    rules = learn_rules(
        features, true_labels ^ (rng.random(4000) < 0.02), min_support=10
    )
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert sorted(
        sorted({condition.feature for condition in rule.conditions})
        for rule in rules[:2]
    ) == [["x", "y"], ["z"]]


@pytest.mark.parametrize("share", [0.0, 0.2])
def test_learns_no_rules_from_uninformative_labels(share):
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"x": rng.random(2000), "flat": np.zeros(2000)},
            rng.random(2000) < share,
            0.8,
            10,
        )
        == []
    )


def test_rules_generalize_to_held_out_documents(spark, data_root):
    documents_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(documents_df, labels_df.filter("doc_id % 3 > 0"))
    assert rules == learn_quality_rules(
        documents_df.repartition(5), labels_df.filter("doc_id % 3 > 0")
    )
    held_out_df = (
        evaluate_quality(documents_df, rules)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .filter("n_words >= 20")
    )
    confusion_matrix = Counter(collect_tuples(held_out_df.select("quality", "kept")))
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )


def test_rules_learned_from_short_documents_keep_long_clean_document(spark):
    repetitive_rows = [
        (
            100 + n,
            " ".join(word for word in generate_prose(n, 20).split() for _ in range(4)),
        )
        for n in range(20)
    ]
    documents_df = make_documents_df(
        spark,
        [
            *((n, generate_prose(n, 80)) for n in range(60)),
            *repetitive_rows,
            (999, LONG_TEXT),
        ],
    )
    labels_df = documents_df.filter("doc_id < 999").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    rules = learn_quality_rules(documents_df, labels_df)
    assert sorted(
        row.doc_id for row in drop_low_quality_documents(documents_df, rules).collect()
    ) == [*range(60), 999]


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("capital_share", True, 0.5),)),
        Rule((Condition("symbols_per_word", True, 0.5),)),
    ]
    clean_text = generate_prose(1, 40)
    df = make_documents_df(
        spark,
        enumerate(
            [
                clean_text,
                clean_text.replace(" ", "# "),
                clean_text.replace(" ", "# ").upper(),
            ]
        ),
    )
    expected = [
        (0, None, True),
        (1, "symbols_per_word > 0.5", False),
        (2, "capital_share > 0.5", False),
    ]
    assert_same_rows(
        evaluate_quality(df, rules).select("doc_id", "rule", "kept"), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    labels_df = create_local_df(
        spark,
        [(1, 0), (4, None), (6, 1), (6, 1), (None, 0), (99, 0)],
        "doc_id long, quality int",
    )
    assert (
        learn_quality_rules(odd_documents, labels_df)
        == learn_quality_rules(no_documents, labels_df)
        == []
    )
    assert_same_rows(
        evaluate_quality(odd_documents, []).select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        drop_low_quality_documents(odd_documents, []),
        odd_documents.filter("n_chars > 100"),
    )
    assert drop_low_quality_documents(no_documents, []).isEmpty()


def test_query_runs_in_single_pass_without_udfs_or_shuffles(spark, small_data):
    result_df = queries.quality_verdicts(spark, small_data)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not any(node in plan for node in ("Python", "Arrow", "Exchange"))
        and plan.count("array_remove") == 1
    )
    rows = (
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
