import math
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from retail_marts.functions.frames import create_local_df
from retail_marts.llm import queries
from retail_marts.llm.decision_diagram import CountDiagram, Node
from retail_marts.llm.filter_audit import (
    audit_filters,
    evaluate_document_filters,
    rank_filter_orders,
)
from retail_marts.llm.tables import SCHEMAS
from tests.llm.corpus import make_documents_df
from tests.support import assert_matches_sql, assert_same_rows


def collect_reachable_nodes(node: Node) -> set[Node]:
    return (
        {node}
        if node.variable is None
        else {node}
        | collect_reachable_nodes(node.clear)
        | collect_reachable_nodes(node.set)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 5),
    st.dictionaries(st.integers(0, 31), st.integers(1, 3), min_size=1),
)
def test_variable_swaps_cover_all_orders_and_match_rebuilt_diagram(n, mask_counts):
    masks = {mask % 2**n: (count,) for mask, count in mask_counts.items()}
    orders = []
    for diagram in CountDiagram(masks, n).every_order():
        orders.append(tuple(diagram.order))
        remaining, expected = dict(masks), []
        for variable in diagram.order:
            removed_counts = [
                remaining.pop(mask)[0]
                for mask in list(remaining)
                if mask >> variable & 1
            ]
            expected.append(
                (
                    variable,
                    (sum(removed_counts),),
                    (sum(count for (count,) in remaining.values()),),
                )
            )
        assert diagram.all_clear_path() == expected

        permuted_masks = {
            sum((mask >> v & 1) << i for i, v in enumerate(diagram.order)): masks[mask]
            for mask in masks
        }
        assert len(collect_reachable_nodes(diagram.root)) == len(
            collect_reachable_nodes(CountDiagram(permuted_masks, n).root)
        )
    assert sorted(orders) == list(permutations(range(n)))


def test_two_filter_audit_matches_hand_computed_values(spark):
    rows = [
        (True, True, True, 5),
        (True, None, None, 2),
        (False, True, True, 1),
        (None, False, True, 10),
    ]
    rows = create_local_df(
        spark, rows, "spam boolean, stub boolean, good boolean, n long"
    )
    filters = {name: col(name) for name in ("spam", "stub")}
    flags = {"good lost": col("good")}
    assert_same_rows(
        audit_filters(rows, filters, lit(None), flags, col("n"), separator=">"),
        [
            ("", "spam>stub", 1, 11, 7, 0, 2, 5, 9, "spam"),
            ("", "spam>stub", 2, 10, 1, 5, 1, 1, 7, "stub"),
            ("", "stub>spam", 1, 12, 6, 0, 1, 6, 7, "stub"),
            ("", "stub>spam", 2, 10, 2, 5, 2, 0, 9, "spam"),
        ],
    )
    with pytest.raises(ValueError, match="from 1 to"):
        audit_filters(rows, {}, lit(""))


def test_expensive_filter_runs_first_only_when_selective_enough(spark):
    rows = [("web", True, False, 8), ("web", False, True, 1), ("web", False, False, 1)]
    rows += [
        ("books", True, False, 1),
        ("books", False, True, 1),
        ("books", False, False, 8),
        ("", False, False, 1),
    ]
    rows = create_local_df(spark, rows, "source string, m boolean, s boolean, n long")
    audit_df = audit_filters(
        rows, {name: col(name) for name in "ms"}, col("source"), copies=col("n")
    )
    expected = [
        ("web", "ms", 32.0, 1),
        ("web", "sm", 37.0, 2),
        ("books", "sm", 37.0, 1),
        ("books", "ms", 39.0, 2),
    ]
    assert_same_rows(
        rank_filter_orders(audit_df, {"m": 3}),
        [*expected, ("", "ms", 4.0, 1), ("", "sm", 4.0, 2)],
    )
    assert rank_filter_orders(audit_df.filter("false"), {}).isEmpty()


def test_filter_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_words: int, prefix: str) -> str:
        return "\x0b".join(f"{prefix}{n % n_distinct}" for n in range(n_words))

    failures_by_text = {
        make_text(50, 50, "a"): "",
        make_text(49, 49, "b") + "\xa0joined": "A",
        make_text(64, 99, "c") + " C0": "",
        make_text(64, 100, "d"): "B",
        ("X" * 20 + make_text(50, 50, "É")).ljust(400, "😀"): "",
        ("X" * 20 + make_text(50, 50, "É")).ljust(399, "😀"): "C",
        make_text(50, 50, "<") + "|": "D",
    }
    duplicate_rows = [(-1, make_text(50, 50, "z"))] * 2 + [
        (None, make_text(50, 50, "z")),
        (99, make_text(50, 50, "z")),
    ]
    evaluated_df = evaluate_document_filters(
        make_documents_df(spark, [*enumerate(failures_by_text), *duplicate_rows]),
        create_local_df(spark, [], SCHEMAS["labels"]),
    )
    failures = [
        (
            row.doc_id,
            "".join(
                letter for letter, name in queries.AUDITED_FILTERS.items() if row[name]
            ),
            row.copies,
        )
        for row in evaluated_df.collect()
    ]
    expected = [(n, failed, 1) for n, failed in enumerate(failures_by_text.values())]
    assert_same_rows(failures, [*expected, (-1, "", 2), (None, "", 1), (99, "E", 1)])


def test_query_matches_reference_sql_for_every_filter_order(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    audit_df = queries.filter_interactions(spark, data_dir)
    assert_matches_sql(audit_df, queries.FILTER_INTERACTIONS_SQL, data_dir)
    total_shapley, total_removed = (
        audit_df.filter("filter_order = 'ABCDE'")
        .agg(F.sum("shapley"), F.sum("removed"))
        .first()
    )
    assert total_shapley == math.factorial(5) * total_removed


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, tmp_path
):
    labels = [
        (2, 1, None),
        (2, 0, 1),
        (2, 1, None),
        (7, None, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]
    for name, df, n_groups in [("odd", odd_documents, 3), ("empty", no_documents, 0)]:
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        audit_df = queries.filter_interactions(spark, str(tmp_path / name))
        assert_matches_sql(audit_df, queries.FILTER_INTERACTIONS_SQL, tmp_path / name)
        assert audit_df.count() == 600 * n_groups
    evaluated_df = evaluate_document_filters(
        odd_documents, create_local_df(spark, labels, SCHEMAS["labels"])
    )
    assert evaluated_df.agg(F.sum("copies")).first()[0] == odd_documents.count()
