"""Judging documents by two fixed rules and by a decision list learned from labelled ones.

Judging is one pass of built-in SQL expressions, without a shuffle or a Python worker. Each row is
judged by its own whole text, so repeated rows and null ids need no care. A null or empty text has no
words and fails. An empty table gives no rows, and without usable labels only the fixed rules apply.
Other columns are never read or replaced, even if they are named like a statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, inline, struct, xxhash64

from retail_marts.llm.decision_list import Rule, first_matching_rule, learn_rules
from retail_marts.llm.text_statistics import FEATURES, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_EXAMPLES = 10_000
# A rule must explain at least one in so many examples, lest it fit stray wrong labels.
EXAMPLES_PER_SUPPORT = 500

BASE_FAILED_SQL = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Rules that reject documents like those whose `quality` label is 0.

    They are fitted on the statistics of at most `max_examples` labelled documents, drawn by the hash
    of their id. Null labels are skipped, a document labelled twice counts with the lower label, and
    documents that fail the fixed rules are left out, since the list never decides on those.
    """
    texts = documents.select("doc_id", "text")
    grades = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    drawn = (
        grades.join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    measured = _with_text_statistics(
        texts.join(broadcast(drawn), "doc_id"), "doc_id", "quality"
    ).filter("NOT base_failed")
    features = measured.selectExpr(
        "xxhash64(doc_id)", "quality = 0", *FEATURES.values()
    ).toDF("draw", "bad", *FEATURES)
    rows = features.distinct().orderBy(*features.columns).limit(max_examples).collect()

    _, bad, *values = np.array(rows, float).reshape(len(rows), len(FEATURES) + 2).T
    support = max(2, len(rows) // EXAMPLES_PER_SUPPORT)
    return learn_rules(
        dict(zip(FEATURES, values, strict=True)), bad == 1, min_support=support
    )


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each row: `doc_id`, its statistics, `base_failed`, the first learned `rule` against it, and `kept`."""
    return _apply_rules(_with_text_statistics(documents, "doc_id"), rules)


def drop_low_quality_documents(
    documents: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """The rows that no rule rejects, with all their columns."""
    packed = documents.select(struct("*").alias("row"))
    return (
        _apply_rules(_with_text_statistics(packed, "row", text="row.text"), rules)
        .filter("kept")
        .select("row.*")
    )


def _with_text_statistics(
    documents: DataFrame, *carried: str, text: str = "text"
) -> DataFrame:
    # Behind a generator, the statistics are computed once, and not again for each filter on them.
    measured = documents.select(*carried, inline(array(text_statistics(text))))
    return measured.withColumn("base_failed", expr(BASE_FAILED_SQL))


def _apply_rules(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule = first_matching_rule(
        rules, {name: expr(formula) for name, formula in FEATURES.items()}
    )
    return measured.withColumn("rule", rule).withColumn(
        "kept", expr("NOT base_failed AND rule IS NULL")
    )
