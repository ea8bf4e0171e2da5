"""Audit how many rows each pipeline filter removes under every possible filter order.

A late filter looks ineffective because earlier ones already removed its documents, while an early filter is
credited with removals that overlap with others. Each document is evaluated once against all filters to get a
failure bitmask, and masks are counted per group (`part`) before the shuffle. Each group, regardless of size,
reduces to a small decision diagram whose all-pass path gives the per-step counts for that diagram's filter order.

All rows are counted, including duplicates. A null `part` or text is treated as an empty string, and a null
filter result or flag as false. Texts are evaluated in full regardless of length. Empty input returns no rows.
Only the referenced columns are read, so other columns cannot cause name collisions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retail_marts.functions.columns import quoted
from retail_marts.llm.batches import Batches, map_batches
from retail_marts.llm.decision_diagram import CountDiagram
from retail_marts.sources.paths import materialize

# Each group produces n * n! rows for n filters, or 322,560 at this limit.
MAX_FILTERS = 8

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT, SYMBOLS = 50, 65, 5, "#$%&*|"


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    flags: Mapping[str, Column] | None = None,
    copies: Column | None = None,
    separator: str = "",
) -> DataFrame:
    """Return metrics per `part`, `filter_order` and `step`. Each of `filters` is true for the rows it rejects.

    `filter_order` is the filter names joined by `separator`. Rows are weighted by `copies` (default 1).

    - `kept` counts the rows remaining after the step, and `removed` the rows it drops.
    - `redundant` counts rows that fail `filter` but were dropped earlier; `unique_fails` those that fail only it.
    - Each entry in `flags` adds a column of the same name, counting removed rows where the flag is true.
    - `shapley` is the filter's removed count summed over all orders, which is n! times its Shapley value.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    flags, copies = flags or {}, lit(1) if copies is None else copies
    mask = sum(
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    weights = array(
        copies, *(when(flag, copies).otherwise(0) for flag in flags.values())
    )
    counts = array(
        *(coalesce(F.sum(col("weights")[i]), lit(0)) for i in range(1 + len(flags)))
    )
    mask_counts = (
        df.select(coalesce(part.cast("string"), lit("")), mask, weights)
        .toDF("part", "mask", "weights")
        .groupBy("part", "mask")
        .agg(counts.alias("counts"))
        .groupBy("part")
        .agg(collect_list(struct("mask", "counts")).alias("masks"))
    )
    metrics = ("kept", "removed", "redundant", "unique_fails", *flags, "shapley")
    metrics_ddl = ", ".join(f"{quoted(name)} bigint" for name in metrics)
    schema = StructType.fromDDL(
        f"part string, filter_order string, step int, {metrics_ddl}, filter string"
    )
    return map_batches(
        mask_counts,
        partial(_audit_parts, list(filters), separator, to_arrow_schema(schema)),
        schema,
    )


def rank_filter_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total `cost` of each `filter_order` and its rank (`position`) within each `part`, cheapest first.

    Every order keeps the same rows, but a filter only evaluates the rows that reach it. `costs` maps filter
    names to per-row costs, defaulting to 1 for unlisted filters. Ties are broken by `filter_order`.
    """
    row_cost = coalesce(
        *(when(col("filter") == name, float(cost)) for name, cost in costs.items()),
        lit(1.0),
    )
    order_costs = audit.groupBy("part", "filter_order").agg(
        F.sum(row_cost * expr("kept + removed")).alias("cost")
    )
    cost_window = Window.partitionBy("part").orderBy("cost", "filter_order")
    return order_costs.withColumn("position", row_number().over(cost_window))


def evaluate_document_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate five common filters, returning distinct results per `doc_id` and `source` with a `copies` count.

    - `short`: fewer than `MIN_WORDS` words, split on ASCII whitespace.
    - `repetitive`: less than `MIN_DISTINCT_PERCENT` of the words are distinct.
    - `shouting`: more than `MAX_CAPITALS_PERCENT` of the code points are A-Z.
    - `symbols`: the text contains any of `SYMBOLS`.
    - `duplicate`: a smaller ID has the same text. Rows tied on ID get the same result; null IDs always pass.

    `good` and `toxic` indicate whether any of the document's `labels` has `quality` or `toxic` equal to 1. Texts
    are read once and only their SHA-256 digests are shuffled. To avoid skew from heavily duplicated texts, each
    digest is reduced to its minimum ID map-side, and the join key includes both digest and ID.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    n_uppercase = octet_length("text") - octet_length(
        regexp_replace("text", "[A-Z]+", "")
    )
    predicates = {
        "short": size(words) < MIN_WORDS,
        "repetitive": _is_under_percent(
            size(array_distinct(words)), size(words), MIN_DISTINCT_PERCENT
        ),
        "shouting": _is_under_percent(
            length("text") - n_uppercase, length("text"), 100 - MAX_CAPITALS_PERCENT
        ),
        "symbols": col("text").rlike(f"[{SYMBOLS}]"),
    }
    evaluated = materialize(
        documents.select("doc_id", "source", text.alias("text"))
        .withColumn(
            "words",
            array_remove(split(regexp_replace("text", r"[\x09-\x0D]", " "), " "), ""),
        )
        .withColumns(predicates)
        .select(
            "doc_id", "source", *predicates, unhex(sha2("text", 256)).alias("digest")
        ),
        "filter-verdicts",
    )
    originals = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_original")
    )
    is_duplicate = (isnotnull("doc_id") & isnull("is_original")).alias("duplicate")
    flags = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    return (
        evaluated.groupBy(*evaluated.columns)
        .agg(F.count("*").alias("copies"))
        .join(originals, ["digest", "doc_id"], "left")
        .groupBy("doc_id", "source", *predicates, is_duplicate)
        .agg(F.sum("copies").alias("copies"))
        .join(flags, "doc_id", "left")
    )


def _is_under_percent(count: Column, total: Column, percent: int) -> Column:
    return 100 * count.cast("bigint") < percent * total.cast("bigint")


def _audit_parts(
    names: Sequence[str], separator: str, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            diagram = CountDiagram(
                {entry["mask"]: tuple(entry["counts"]) for entry in row["masks"]},
                len(names),
            )
            steps = [
                (row["part"], *step)
                for step in _iter_filter_steps(diagram, names, separator)
            ]
            yield pa.record_batch(list(zip(*steps, strict=True)), schema=schema)


def _iter_filter_steps(
    diagram: CountDiagram, names: Sequence[str], separator: str
) -> Iterator[tuple]:
    """Yield metrics per order and step. Running a filter first gives its total failures; last, its unique failures."""
    paths = [ordered.all_clear_path() for ordered in diagram.every_order()]
    total_fails, unique_fails = (
        {path[i][0]: path[i][1][0] for path in paths} for i in (0, -1)
    )
    shapley = Counter()
    for path in paths:
        shapley.update({bit: removed_counts[0] for bit, removed_counts, _ in path})

    for path in paths:
        order = separator.join(names[bit] for bit, *_ in path)
        for step, (bit, (removed, *flag_counts), (kept, *_)) in enumerate(
            path, start=1
        ):
            redundant = total_fails[bit] - removed
            yield order, step, kept, removed, redundant, unique_fails[
                bit
            ], *flag_counts, shapley[bit], names[bit]
