import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retail_marts.functions.frames import create_local_df
from retail_marts.llm import queries
from retail_marts.llm.bpe import BpeTokenizer, PrefixCodec, encode_documents
from retail_marts.llm.encoding import BYTE_ALPHABET, ChunkedEncoder, get_library_encoder
from retail_marts.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, sha256
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　'.,!|<>0a",
    "  ",
    "'s",
    "'ll",
    "é",
    "è",
    "à",
    "中",
    "😀",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, " the", "<|endoftext|>"]) | st.text(max_size=5),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module")
def codec(definition) -> PrefixCodec:
    return PrefixCodec(definition)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_both_encoders_match_reference_token_ids(codec, definition, library, texts):
    column = pa.array(["sliced off", *texts])[1:]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        codec.encode(column).to_pylist()
        == get_library_encoder(definition)(column).to_pylist()
        == expected
    )
    assert codec.decode(codec.encode(column)).to_pylist() == texts


@pytest.mark.parametrize(
    "unit", ["a", " ", "\n", "-", "=", "ab", "0", "é", "ÃÂ", "thethe.", "😀"]
)
def test_repeated_sequences_merge_left_to_right(codec, library, unit):
    runs = [unit * length for length in (*range(1, 70), 20_001)]
    assert codec.encode(pa.array(runs)).to_pylist() == [
        library.encode(run).ids for run in runs
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merge_tables_with_unreachable_tokens_match_reference(definition, seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens[: 4 + len(merges) // 2], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append([left, right])
    config = json.loads(definition) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate([*BYTE_ALPHABET, *tokens[3:]])},
        "merges": merges,
    }
    words = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(500)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(json.dumps(config)).encode_batch(words)
    ]
    assert (
        PrefixCodec(json.dumps(config)).encode(pa.array(words)).to_pylist() == expected
    )


def test_full_cache_does_not_change_token_ids(library):
    encoder = ChunkedEncoder(
        lambda word: [token.id for token in library.model.tokenize(word)],
        {},
        cache_size=10,
    )
    for text in (generate_prose(seed, 200) for seed in (1, 2, 1)):
        assert encoder(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(0)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(20)]
        for _ in range(200)
    ]
    df = create_local_df(
        spark,
        [(ids,) for ids in [*id_lists, [], None, [64, None, -1, 50256]]],
        "ids array<int>",
    )
    decoded = [
        text for (text,) in df.select(BpeTokenizer(spark).decode("ids")).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "a<|endoftext|>",
    ]


def test_encodes_edge_case_rows_without_truncation(
    odd_documents, no_documents, library
):
    encoded = encode_documents(odd_documents).select(
        "doc_id", "token_ids", "n_tokens", "decoded_text"
    )
    ids = {text: library.encode(text or "").ids for _, text in EDGE_CASE_ROWS}
    assert_same_rows(
        encoded,
        [
            (doc_id, ids[text], len(ids[text]), text or "")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert encode_documents(no_documents).isEmpty()


def test_round_trip_query_returns_token_id_and_text_digests(spark, small_data, library):
    expected = []
    for row in read_corpus_table(spark, small_data, "documents").collect():
        ids = library.encode(row.text).ids
        expected.append(
            (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        )
    assert_same_rows(queries.bpe_round_trip(spark, small_data), expected)


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(spark, str(tokenizer_dir / "word_bpe_49k.json"))
