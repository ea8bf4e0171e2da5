import numpy as np
import pytest

from retail_marts.functions.frames import create_local_df
from retail_marts.llm.prefix_scan import exclusive_prefix_scan
from retail_marts.llm.token_counts import (
    count_tokens,
    length_histogram,
    list_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows

EOS_TOKEN_ID = 0x0101


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 64), (">u4", 10**6)]
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(0)
    lengths = [0, 0, 63, 64, 1, 5000, *rng.integers(0, 90, 40).tolist(), 17]
    # When adjacent, these two token IDs contain the EOS byte pattern at an unaligned offset.
    tokens = np.concatenate(
        [[*rng.choice([0x0100, 0x0001], length), EOS_TOKEN_ID] for length in lengths]
    )[:-1]
    token_dir = tmp_path / "100% tokens"
    token_dir.mkdir()
    for shard_index, shard in enumerate(np.split(tokens, [100, 100, 2000, 4000, 6000])):
        shard.astype(dtype).tofile(token_dir / f"shard {shard_index}.bin")

    counts_df = count_tokens(
        list_token_files(spark, str(token_dir)), EOS_TOKEN_ID, dtype, block_tokens
    )
    starts = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
    expected = [
        (n, int(starts[n]), length, n < len(lengths) - 1)
        for n, length in enumerate(lengths)
    ]
    assert_same_rows(
        counts_df.select("document", "start", "n_tokens", "terminated"), expected
    )


def test_counts_match_tokenizer_for_edge_case_documents(spark, tmp_path, library):
    encoded = [library.encode(text or "").ids for _, text in EDGE_CASE_ROWS]
    eos_id = library.token_to_id("<|endoftext|>")
    for name, shard_docs in {"first": encoded[:4], "second": encoded[4:]}.items():
        np.array(
            [token for ids in shard_docs for token in (*ids, eos_id)], "<u2"
        ).tofile(tmp_path / name)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), eos_id, block_tokens=50_000
    )
    assert_same_rows(
        counts_df.select("document", "n_tokens"), list(enumerate(map(len, encoded)))
    )


def test_edge_case_file_listings_and_length_histogram(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    np.array(
        [
            EOS_TOKEN_ID,
            5,
            6,
            EOS_TOKEN_ID,
            5,
            6,
            7,
            EOS_TOKEN_ID,
            5,
            6,
            7,
            8,
            EOS_TOKEN_ID,
        ],
        "<u2",
    ).tofile(path)
    file_rows = [
        (f"file:{path}", 26, 1),
        (f"file:{path}", 26, 2),
        (None, 4, 3),
        ("file:/unsized", None, 4),
    ]
    files_df = create_local_df(spark, file_rows, "file string, n_bytes long, block int")
    assert_same_rows(
        length_histogram(count_tokens(files_df, EOS_TOKEN_ID)),
        [(0, 1, 0), (2, 2, 5), (4, 1, 4)],
    )
    assert count_tokens(files_df.filter("false"), EOS_TOKEN_ID).isEmpty()
    with pytest.raises(ValueError, match="middle of a 4-byte id"):
        count_tokens(files_df, EOS_TOKEN_ID, "<u4")


def test_prefix_scan_accumulates_across_groups(spark):
    values = [2, 9, 1, 4, 0, 11, 3]
    df = create_local_df(
        spark,
        [(n // 3, n, value) for n, value in enumerate(values)],
        "g int, n int, v int",
    )
    rows = (
        exclusive_prefix_scan(df, "g", "n", sums={"total": "v"}, maxima={"peak": "v"})
        .orderBy("n")
        .collect()
    )
    assert [row.total for row in rows] == [0, 2, 11, 12, 16, 16, 27]
    assert [row.peak for row in rows] == [0, 2, 9, 9, 9, 9, 11]
