import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from retail_marts.llm import exact_dedup, queries
from retail_marts.llm.cuckoo import CuckooFilter, may_contain
from retail_marts.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from retail_marts.sources.paths import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sha256
from tests.support import assert_same_rows, collect_tuples


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    ranked = {
        text: sorted(ids, key=lambda n: (n is not None, n or 0), reverse=True)
        for text, ids in ids_by_text.items()
    }
    return [
        (n, ids[0], len(ids), rank == 0, sha256(text))
        for text, ids in ranked.items()
        for rank, n in enumerate(ids)
    ]


def test_cuckoo_filter_matches_counter_after_resizes_and_deletes():
    rng = random.Random(0)
    cuckoo = CuckooFilter()
    counter = Counter()
    digests = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(5000))]
    for _ in range(30_000):
        digest, delta = rng.choice(digests), rng.choice([1, 1, 2, -1, -3])
        cuckoo.change(digest, delta)
        counter[digest] = max(counter[digest] + delta, 0)
    assert [cuckoo.count(digest) for digest in digests] == [
        counter[digest] for digest in digests
    ]
    assert len(+counter) < len(cuckoo.fingerprints) <= 8192

    hits = may_contain(cuckoo.fingerprints.tobytes(), np.array(digests))
    is_present = np.array([counter[digest] > 0 for digest in digests])
    assert hits[is_present].all() and hits[~is_present].mean() < 0.005


def test_digests_with_same_fingerprint_and_bucket_are_counted_separately():
    cuckoo = CuckooFilter()
    digests = [i << 6 for i in range(20)]
    for digest in digests:
        cuckoo.change(digest, 1)
    cuckoo.change(digests[0], -1)
    assert [cuckoo.count(digest) for digest in digests] == [0] + [1] * 19


@pytest.mark.parametrize("digest_bits", [3, 64])
def test_digest_index_insert_save_load_and_delete(spark, tmp_path, digest_bits):
    # Most 3-bit digests collide, so the index must compare contents to distinguish texts.
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 70}") for n in range(150)]
    initial_index = DigestIndex.empty(spark, 2, digest_bits).insert(
        make_documents_df(spark, rows[:40])
    )
    initial_index.save(str(tmp_path / "index"))
    full_index = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        make_documents_df(spark, rows[40:])
    )
    assert_same_rows(full_index.duplicates(), reference_exact_dedup(rows))

    deleted_rows = [row for row in rows if row[0] > 120 or row[1] == "text 1"]
    pruned_index = full_index.delete(
        make_documents_df(
            spark, [*deleted_rows, *deleted_rows, (999, None), (None, None)]
        )
    )
    assert_same_rows(
        pruned_index.duplicates(),
        reference_exact_dedup([row for row in rows if row not in deleted_rows]),
    )
    assert sum(sum(shard.copies) for shard in pruned_index.filters.collect()) == len(
        rows
    ) - len(deleted_rows)
    probe_df = make_documents_df(
        spark,
        [(500, "hot"), (501, "text 1"), (502, "text 2"), (503, "Hot"), (504, None)],
    )
    assert_same_rows(pruned_index.known(probe_df), [(500, "hot"), (502, "text 2")])
    with pytest.raises(FileExistsError):
        pruned_index.save(str(tmp_path / "index"))


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert_same_rows(
        find_exact_duplicates(odd_documents), reference_exact_dedup(EDGE_CASE_ROWS)
    )
    expected_df = odd_documents.filter("text IS NOT NULL AND NOT doc_id <=> 6")
    assert_same_rows(drop_exact_duplicates(odd_documents), expected_df)
    assert find_exact_duplicates(no_documents).isEmpty()


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    df = make_documents_df(
        spark, [(1, ""), (2, None), (2, None), (None, "x"), (None, "x"), (3, "x ")]
    )
    assert_same_rows(
        drop_exact_duplicates(df.select("text", "doc_id")),
        [(None, 2), ("x", None), ("x ", 3)],
    )


@pytest.mark.parametrize("doc_id", ["7L", "bigint(NULL)"])
def test_hot_key_is_salted_across_buckets_and_kept_once(spark, monkeypatch, doc_id):
    captured = {}
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df, name: captured.setdefault(name, materialize(df, name)),
    )
    result_df = find_exact_duplicates(
        spark.range(0, 2400, 1, 24).selectExpr(f"{doc_id} AS doc_id", "'same' AS text")
    )
    assert_same_rows(
        result_df.groupBy("kept", "group_size").count(),
        [(True, 2400, 1), (False, 2400, 2399)],
    )
    assert (
        max(size for _, size in captured["copies"].groupBy("salt").count().collect())
        <= 800
    )


def test_query_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(
        collect_tuples(queries.exact_duplicates(spark, small_data)), expected
    )
