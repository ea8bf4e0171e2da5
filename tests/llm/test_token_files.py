import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from retail_marts.llm import pfor, queries
from retail_marts.llm.batches import lengths_to_offsets
from retail_marts.llm.tables import read_corpus_table
from retail_marts.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support import assert_same_rows, collect_tuples


def reference_token_layout(rows: list[tuple], tokenizer, eos_id: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    sequences = [[*tokenizer.encode(text or "").ids, eos_id] for _, text in rows]
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.integers(0, 100),
    st.integers(0, 10**6),
)
def test_blocks_round_trip_at_any_bit_width(
    length, inlier_bits, outlier_bits, percentile, seed
):
    rng = np.random.default_rng(seed)
    inliers, outliers = (
        rng.integers(0, 2**bits, length) for bits in (inlier_bits, outlier_bits)
    )
    values = np.minimum(
        np.where(rng.random(length) < 0.08, outliers, inliers) + seed, 2**32 - 1
    )
    data, sizes = pfor.pack(values, percentile)
    assert np.array_equal(
        pfor.unpack(data, lengths_to_offsets(sizes)[:-1])[:length], values
    )


def test_outlier_does_not_increase_block_bit_width():
    values = np.array([1000, 1001] * 64)
    values[5] = 1001 + 2 * 300
    data, _ = pfor.pack(values)
    header = [232, 3, 0, 0, 1, 1, 2]
    low_bits = [0b10101010] * 16
    assert data.tolist() == [*header, *low_bits, 5, 300 % 256, 300 // 256]


@pytest.fixture
def small_batches_and_tasks(spark):
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


def test_preserves_document_order_across_files(
    spark, library, tmp_path, small_batches_and_tasks
):
    rows = [(n * 37 % 211, generate_prose(n, n % 90)) for n in range(211)]
    token_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        make_documents_df(spark, rows),
        str(token_dir),
        end_id=50256,
        tokens_per_file=1500,
    )
    assert manifest_df.count() > 8
    (token_dir / "tokens-000001-0000-of-a-lost-attempt.pfor").write_bytes(
        b"half a file"
    )
    expected = reference_token_layout(rows, library, 50256)
    assert_same_rows(read_token_files(spark, str(token_dir)), expected)
    assert_same_rows(
        read_token_files(spark, str(token_dir), (101, 140)), expected[101:141]
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), str(token_dir), end_id=0)


def test_corruption_fails_only_reads_of_affected_documents(spark, tmp_path):
    write_token_files(
        make_documents_df(
            spark, [(1, generate_prose(1, 500)), (2, generate_prose(2, 500))]
        ).coalesce(1),
        str(tmp_path),
        end_id=0,
    )
    path = min(tmp_path.glob("*.pfor"))
    # Corrupt the first document by flipping one bit.
    path.write_bytes(
        bytes(byte ^ (offset == 20) for offset, byte in enumerate(path.read_bytes()))
    )
    assert read_token_files(spark, str(tmp_path), (2, 2)).count() == 1
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, library, tmp_path
):
    write_token_files(odd_documents, str(tmp_path / "odd"), end_id=0)
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "odd")),
        reference_token_layout(EDGE_CASE_ROWS, library, 0),
    )
    write_token_files(no_documents, str(tmp_path / "none"), end_id=0)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_packed_tokens_query_matches_reference_layout(spark, small_data, library):
    rows = collect_tuples(
        read_corpus_table(spark, small_data, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.packed_tokens(spark, small_data),
        [row[:4] for row in reference_token_layout(rows, library, 0)],
    )
