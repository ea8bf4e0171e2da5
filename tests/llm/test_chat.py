"""Tests for chat formatting and parsing. All conversations are synthetic."""

from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from retail_marts.functions.frames import create_local_df
from retail_marts.llm.bpe import BpeTokenizer
from retail_marts.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    parse_formatted,
)
from retail_marts.llm.queries import chat_round_trip
from retail_marts.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import LONG_TEXT, sha256
from tests.support import assert_same_rows, collect_tuples

START, TEXT, END = 50257, 50258, 50259


def make_conversations_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"])


def reference_digests(rows: list[tuple]) -> list[tuple]:
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, turns in turns_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


@pytest.mark.parametrize("learn_turn_end", [False, True])
def test_short_conversation_token_ids_and_loss_mask(spark, library, learn_turn_end):
    df = make_conversations_df(
        spark, [(1, 1, "assistant", " no </s>"), (1, 0, "user", "hi")]
    )
    tokenizer = BpeTokenizer(spark)
    template = ChatTemplate(learn_turn_end=learn_turn_end)
    formatted = format_conversations(df, tokenizer, template)
    user_ids, greeting_ids, assistant_ids, answer_ids = (
        library.encode(text).ids for text in ("user", "hi", "assistant", r" no <\/s>")
    )
    prompt_ids = [
        START,
        *user_ids,
        TEXT,
        *greeting_ids,
        END,
        START,
        *assistant_ids,
        TEXT,
    ]
    loss_mask = [False] * len(prompt_ids) + [True] * len(answer_ids) + [learn_turn_end]
    text = r"<s>user[TEXT]hi</s><s>assistant[TEXT] no <\/s></s>"
    assert collect_tuples(formatted) == [
        (1, 0, 0, [*prompt_ids, *answer_ids, END], loss_mask, text)
    ]
    turns = [("user", "hi"), ("assistant", " no </s>")]
    assert collect_tuples(parse_formatted(formatted, tokenizer, template)) == [
        (1, 0, 0, turns, " no </s>", len(text))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["<", "[", "\\", "/s>", "s>", "INST]", "/", "TEXT]", "x", "\n"])
    ).map("".join)
)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    template = ChatTemplate()
    escaped = template.escape(pa.array([text]))
    assert not any(
        control in escaped[0].as_py()
        for control in (*template.markers, *template.foreign)
    )
    assert template.unescape(escaped).to_pylist() == [text]


def test_rejects_template_with_ambiguous_escapes():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(markers=("<<s>>", "[TEXT]", "</s>"))


def test_round_trip_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<|endoftext|><s>[TEXT]<\\s> <"),
    ]
    rows += [
        (1, 2, "assistant", "\\/s>"),
        (2, None, "assistant", "first"),
        (2, 0, None, None),
        (2, -5, "<s>", ""),
    ]
    rows += [
        (3, 0, "user", "tie b"),
        (3, 0, "user", "tie a"),
        (3, 1, "assistant", "😀"),
        (3, 1, "assistant", "😀"),
    ]
    rows += [
        (None, 0, "assistant", None),
        (None, 1, "assistant", LONG_TEXT),
        (0, 0, "Assistant", "not learned"),
    ]
    name_collision_df = make_conversations_df(spark, rows).withColumns(
        dict.fromkeys(("part", "piece", "input_ids"), lit("theirs"))
    )
    assert_same_rows(
        chat_round_trip(name_collision_df).drop("formatted_chars"),
        reference_digests(rows),
    )
    assert chat_round_trip(name_collision_df.filter("false")).isEmpty()


@pytest.mark.parametrize("conv_id", [1, None])
def test_skewed_conversation_with_duplicate_turns_is_split_across_tasks(spark, conv_id):
    rows = [
        (conv_id, min(turn, 300), ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(5000)
    ]
    rows += [(conv_id, None, "assistant", "again")] * 40_000 + [
        (2, 10**9, "user", "late"),
        (2, 0, "assistant", "hi"),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    tokenizer = BpeTokenizer(session)
    formatted = format_conversations(
        make_conversations_df(session, rows), tokenizer, bytes_per_piece=10**5
    )
    chunks = collect_tuples(
        formatted.selectExpr("part", "piece", "regexp_count(text, '</s>')")
    )
    assert sorted(chunk[:2] for chunk in chunks) == [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    ]
    assert max(num_turns for *_, num_turns in chunks) < len(rows) / 4
    digests = digest_conversations(parse_formatted(formatted, tokenizer))
    assert_same_rows(digests.drop("formatted_chars"), reference_digests(rows))


def test_round_trip_preserves_sample_conversations(spark, small_data):
    df = read_corpus_table(spark, small_data, "conversations")
    assert_same_rows(
        chat_round_trip(df).drop("formatted_chars"),
        reference_digests(collect_tuples(df)),
    )
