import random

import numpy as np
import pyarrow as pa
import pytest

from retail_marts.llm import near_dedup, queries
from retail_marts.llm.batches import rebatch_by_group
from retail_marts.llm.minhash import MinHash
from retail_marts.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from retail_marts.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_connected_components,
    make_documents_df,
    replace_random_words,
    generate_prose,
    get_shingles,
)
from tests.support import assert_same_rows, collect_tuples


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_hashed_shingle_sets_preserve_sizes_and_overlaps():
    texts = [
        None,
        "",
        " \n",
        "One",
        "one ",
        "É a",
        "é A",
        "a b c",
        "a\x0bb\tc d",
        "a b c d a b c d",
        "a b c\x1cd",
    ]
    offsets, hashes = MinHash(4).shingle_sets(pa.array(texts))
    hash_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    assert np.diff(offsets).tolist() == [len(get_shingles(text, 4)) for text in texts]
    expected_overlaps = [
        len(get_shingles(a, 4) & get_shingles(b, 4)) for a in texts for b in texts
    ]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == expected_overlaps


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shift", [10, 30, 90])
def test_jaccard_estimates_correct_for_random_collisions(bits, shift):
    minhash = MinHash(1, bits=bits)
    texts = [
        make_numbered_words(f"pair{pair}x", start, start + 90)
        for pair in range(150)
        for start in (0, shift)
    ]
    signatures = minhash.pack(minhash.minima(*minhash.shingle_sets(pa.array(texts))))
    assert signatures.nbytes == len(texts) * minhash.permutations * bits // 8
    estimates = minhash.estimates(signatures).diagonal(1)[::2]
    assert estimates.mean() == pytest.approx((90 - shift) / (90 + shift), abs=0.015)


@pytest.mark.parametrize("union", [5, 200])
def test_lsh_bands_and_estimates_have_no_false_negatives_at_threshold(union):
    minhash = MinHash(1)
    texts = [
        make_numbered_words(f"pair{pair}x", 0, end)
        for pair in range(1000)
        for end in (union, union * 4 // 5)
    ]
    min_hashes = minhash.minima(*minhash.shingle_sets(pa.array(texts)))
    band_keys = minhash.band_keys(min_hashes)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.8 ** minhash.band_rows(), abs=0.01
    )
    assert (
        minhash.estimates(minhash.pack(min_hashes)).diagonal(1)[::2].min()
        >= minhash.least_estimate()
    )


@pytest.mark.parametrize("block_documents", [2, 12, 800])
def test_connected_components_match_brute_force(spark, block_documents):
    base_text = generate_prose(1, 150)
    passage = generate_prose(2, 100)
    texts = [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(60)]
    texts += [
        f"{passage} {generate_prose(100 + extra, extra)}" for extra in range(5, 45)
    ]
    texts += [
        make_numbered_words("chain", start, start + 100) for start in range(0, 200, 8)
    ]
    texts += [make_numbered_words("edge", 0, end) for end in (103, 83, 66)]
    texts += [
        base_text.upper(),
        *[base_text] * 20,
        *(generate_prose(seed, 40) for seed in range(200, 230)),
        "a b",
        "A  b",
        "a b c",
    ]
    rows = list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHash(4), block_documents
    )
    assert_same_rows(result_df, reference_connected_components(rows, 4))


def test_shared_passage_alone_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    passage = generate_prose(2, 100)
    tile_row_counts = []
    original_tiles_fn = near_dedup._crossing_tiles
    rows = [
        (n, f"{passage} {make_numbered_words(f'own{n}x', 0, 26)}") for n in range(400)
    ]
    rows += [(400 + n, f"{text} and more") for n, text in rows[:3]]

    def spy_on_tiles(*args):
        tile_row_counts.append(original_tiles_fn(*args).count())
        return original_tiles_fn(*args)

    monkeypatch.setattr(near_dedup, "_crossing_tiles", spy_on_tiles)
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows), block_documents=4),
        reference_connected_components(rows, 5),
    )
    assert sum(tile_row_counts) < len(rows)


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    rows = collect_tuples(
        read_corpus_table(spark, small_data, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicates(spark, small_data),
        reference_connected_components(rows, 4),
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = [
        (n, len(get_shingles(text, 5)), {5: 4, 7: 6}.get(n, n), n not in (5, 7))
        for n, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(find_near_duplicates(odd_documents), expected)
    assert_same_rows(
        drop_near_duplicates(odd_documents),
        odd_documents.filter("coalesce(doc_id, 0) NOT IN (5, 7)"),
    )
    assert find_near_duplicates(no_documents).isEmpty()


def test_texts_with_same_id_are_treated_as_one_document(spark):
    text_a, text_b, text_c = (generate_prose(seed, 60) for seed in (1, 2, 3))
    df = make_documents_df(
        spark,
        [
            (1, text_a),
            (5, text_a),
            (5, text_b),
            (5, ""),
            (7, text_b),
            (8, text_c),
            (None, text_a),
        ],
    )
    expected = [
        (1, 1, True),
        *[(5, 1, False)] * 3,
        (7, 1, False),
        (8, 8, True),
        (None, None, True),
    ]
    assert_same_rows(find_near_duplicates(df).drop("n_shingles"), expected)


def test_rebatch_merges_groups_spanning_batches():
    keys = [None, None, 0, 1, 1, 1, 1, 1, 2]
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(2)
    group_sizes = [
        size
        for _, offsets in rebatch_by_group(batches, ["key"])
        for size in np.diff(offsets)
    ]
    assert group_sizes == [2, 1, 5, 1]
