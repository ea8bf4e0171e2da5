"""Per-row text statistics (counts and ratios) computed with built-in SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 8

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

# Features for rule learning, as SQL over the fields of `text_statistics`. Unlike the distinct-word ratio, none
# of these drifts with text length, so rules learned from short examples do not penalize long documents.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "doubled_word_share": "n_doubled_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def text_statistics(text: str = "text") -> Column:
    """Return a struct of bigint counts over each row's full text. All counts are 0 for a null.

    Words are separated by ASCII whitespace. `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the
    words covered by any repeated n-gram of `REPEAT_WINDOW` words, including its first occurrence.
    `n_doubled_words` counts words equal to the previous word.
    """
    text = f"coalesce(cast({text} AS string), '')"
    count_exprs = {
        "n_words": "size(v.words)",
        "word_chars": "length(concat_ws('', v.words))",
        "n_symbols": _count_characters("v.unusual", SYMBOLS.replace("&", r"\&")),
        "n_dup_lines": "size(v.lines) - size(array_distinct(v.lines))",
        "n_repeat_words": _repeat_words_sql("v.words"),
        "n_lines": "size(v.lines)",
        "n_doubled_words": "size(filter(v.words, (word, i) -> word = get(v.words, i - 1)))",
        "n_capitals": _count_characters("v.unusual", r"\p{Lu}"),
        "n_digits": _count_characters("v.unusual", r"\p{Nd}"),
        "n_non_letters": r"length(regexp_replace(v.unusual, r'[\p{L}\p{M}]+', ''))",
    }
    parsed_text = f"""named_struct(
        'words', array_remove(split(regexp_replace({text}, r'[\\x09-\\x0D]', ' '), ' '), ''),
        'lines', filter(split({text}, '\\n'), line -> line RLIKE r'[^{SPACE}]'),
        'unusual', regexp_replace({text}, r'[a-z{SPACE}]+', ''))"""
    fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in count_exprs.items()
    )
    return F.expr(_let("v", parsed_text, f"named_struct({fields})"))


def _let(name: str, value: str, body: str) -> str:
    """Build SQL for `body` with `value` evaluated once. Spark would inline a named column into each lambda using it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_characters(text: str, character_class: str) -> str:
    return f"length(regexp_replace({text}, r'[^{character_class}]+', ''))"


def _repeat_words_sql(words: str) -> str:
    """Build SQL to count words in repeated n-grams: prefilter on a hash of three words, then compare in full."""
    sampled_words = ", ".join(
        f"{words}[at + {offset}]"
        for offset in (0, REPEAT_WINDOW // 2, REPEAT_WINDOW - 1)
    )
    positions = f"sequence(0, size({words}) - {REPEAT_WINDOW})"
    hash_matches = _duplicate_entries_sql(
        f"transform({positions}, at -> shiftleft(xxhash64({sampled_words}), 32) | at)",
        "shiftright({}, 32)",
    )
    candidates = f"transform({hash_matches}, entry -> int(entry & {2**32 - 1}))"
    ngram = f"concat_ws(' ', slice({words}, at + 1, {REPEAT_WINDOW}))"
    repeats = _duplicate_entries_sql(
        f"transform({candidates}, at -> named_struct('words', {ngram}, 'at', at))",
        "{}.words",
    )
    # Count each n-gram's words only up to the start of the next repeated one, to avoid double-counting overlaps.
    word_counts = (
        f"transform(starts, (at, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - at))"
    )
    total = _let(
        "starts",
        f"sort_array({repeats}.at)",
        f"aggregate({word_counts}, 0, (total, more) -> total + more)",
    )
    return f"if(size({words}) > {REPEAT_WINDOW}, {total}, 0)"


def _duplicate_entries_sql(entries: str, key: str) -> str:
    """Build SQL to select array entries with a duplicate `key`. Entries must sort by `key`; `{}` stands for an entry."""
    current_key, prev_key, next_key = (
        key.format(entry)
        for entry in ("entry", "get(sorted, i - 1)", "get(sorted, i + 1)")
    )
    return _let(
        "sorted",
        f"sort_array({entries})",
        f"filter(sorted, (entry, i) -> {current_key} IN ({prev_key}, {next_key}))",
    )
