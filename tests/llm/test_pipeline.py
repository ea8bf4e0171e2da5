from functools import partial
from pathlib import Path

import pytest

import corpus_pipeline
from retail_marts.functions.frames import broadcast_if_few, create_local_df
from retail_marts.llm import exact_dedup, near_dedup
from retail_marts.llm.mixing import fit_mixture, profile_documents, tempered_targets
from retail_marts.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_prose,
)
from tests.support import assert_same_rows, collect_tuples

CLEAN_TEXTS = {n: generate_prose(n, 200) for n in range(60)}
# Synthetic low-quality data: all-caps texts that only a learned rule can catch, and one text that is too short.
LOW_QUALITY_TEXTS = {
    100 + n: generate_prose(100 + n, 200).upper() for n in range(12)
} | {120: "too short"}
DUPLICATE_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: replace_random_words(CLEAN_TEXTS[1], 1, 2),
    202: replace_random_words(CLEAN_TEXTS[2], 2, 30),
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS

# Indices of the rows in `EDGE_CASE_ROWS` that each filtering stage retains.
RETAINED_EDGE_CASE_ROWS = {
    "quality_rules": [3, 4, 5, 6, 7, 8, 11],
    "exact_dedup": [1, 2, 3, 4, 7, 8, 10, 11],
    "near_dedup": [0, 1, 2, 3, 5, 6, 8, 9, 10, 11],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (n, int(n in CLEAN_TEXTS), 0) for n in (*range(0, 60, 2), *range(100, 108))
    ]
    make_documents_df(spark, TEXTS.items()).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, folder, tmp_path, library):
    documents_df, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), [
        set(TEXTS)
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents_df, folder).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append({row.doc_id for row in documents_df.collect()})
    input_ids, after_quality, after_exact, after_near, after_mixing, after_encoding = (
        ids_by_stage
    )
    assert (
        input_ids - after_quality,
        after_quality - after_exact,
        after_exact - after_near,
    ) == (set(LOW_QUALITY_TEXTS), {0}, {201})
    assert set() < after_encoding == after_mixing < after_near
    assert all(
        row.token_ids == library.encode(TEXTS[row.doc_id]).ids and row.round_trip
        for row in documents_df.collect()
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert_same_rows(corpus_pipeline.run(spark, folder), documents_df)
    assert [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["bpe_encoding"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_documents, no_documents, library, name, stage
):
    result_df = stage(spark, odd_documents, folder)
    if name == "bpe_encoding":
        assert set(result_df.columns) == set(odd_documents.columns) - {
            "text",
            "decoded_text",
        }
        expected = [
            (n, library.encode(text or "").ids, True) for n, text in EDGE_CASE_ROWS
        ]
        assert_same_rows(result_df["doc_id", "token_ids", "round_trip"], expected)
    else:
        assert result_df.dtypes == odd_documents.dtypes
        assert set(result_df.collect()) <= set(odd_documents.collect())
        if name == "source_mixing":
            profile_df = profile_documents(odd_documents)
            sample_df = fit_mixture(profile_df, tempered_targets(profile_df)).sample(
                profile_df
            )
            assert not sample_df.isEmpty()
            assert_same_rows(result_df.select("doc_id"), sample_df.select("doc_id"))
        else:
            assert_same_rows(
                result_df["doc_id", "text"],
                [EDGE_CASE_ROWS[i] for i in RETAINED_EDGE_CASE_ROWS[name]],
            )
    assert stage(spark, no_documents, folder).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_exact_copies, corpus_pipeline.remove_near_copies]
)
def test_dedup_output_is_unchanged_when_candidates_exceed_broadcast_limit(
    spark, folder, monkeypatch, stage
):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected = collect_tuples(stage(spark, documents_df, folder))
    for module in (exact_dedup, near_dedup):
        monkeypatch.setattr(
            module, "broadcast_if_few", partial(broadcast_if_few, limit=0)
        )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffle_join_df = stage(spark, documents_df, folder)
        assert_same_rows(shuffle_join_df, expected)
        assert (
            "Broadcast"
            not in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
