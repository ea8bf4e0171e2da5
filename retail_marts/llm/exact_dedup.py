"""Exact deduplication using a digest index that supports inserts and deletes.

The index is a table of cuckoo filters, one per digest shard. Building it shuffles only 64-bit
digests. A document whose digest matches no other is unique. The rest are bucketed by digest and
compared by text, so a hash collision never merges different texts.

Texts are compared in full regardless of length, and null text is treated as empty. Among duplicates, the row
with the largest `doc_id` is kept, with null IDs ranked lowest. Repeated rows are all counted, and exactly one row
per text is kept. Empty input returns no rows. Columns other than `doc_id` and `text` do not affect deduplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    first,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from retail_marts.functions.frames import broadcast_if_few, create_local_df
from retail_marts.llm.batches import list_array, unpack_list_array, configure_workers
from retail_marts.llm.cuckoo import CuckooFilter, may_contain
from retail_marts.llm.files import create_output_folder
from retail_marts.sources.paths import SharedPath, materialize

DOCUMENTS_PER_SHARD = 200_000
FILTERS = (
    "shard bigint, fingerprints binary, digests array<bigint>, copies array<bigint>"
)
CONTENTS = "digest bigint, doc_id bigint, text string"


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the ID retained for its text), `group_size`, `kept` and `text_sha256`."""
    return DigestIndex.of(documents).duplicates()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    index = DigestIndex.of(documents)
    rows = documents.select(
        *index.content_columns(), struct("*").dropFields("text").alias("rest")
    )
    deduplicated = _verify_filter_hits(rows, index.repeated_digests()).filter("kept")
    return deduplicated.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select(*(col("row")[name].alias(name) for name in documents.columns))


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of a corpus's current documents and their digest filters. Updates return a new index.

    Each shard's filter is processed by a single task, so size `shards` for the corpus's expected growth.
    `contents` remains a lazy view of the inserted DataFrames until the index is saved.
    """

    filters: DataFrame
    contents: DataFrame
    shards: int
    digest_bits: int = 64

    @classmethod
    def empty(
        cls, spark: SparkSession, shards: int, digest_bits: int = 64
    ) -> DigestIndex:
        return cls(
            create_local_df(spark, [], FILTERS),
            create_local_df(spark, [], CONTENTS),
            shards,
            digest_bits,
        )

    @classmethod
    def of(cls, documents: DataFrame) -> DigestIndex:
        spark = documents.sparkSession
        shards = max(
            4 * _shuffle_partitions(spark),
            math.ceil(documents.count() / DOCUMENTS_PER_SHARD),
        )
        return cls.empty(spark, shards).insert(documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        shards, digest_bits = map(
            int, (SharedPath(spark, path) / "layout").read_text().split()
        )
        return cls(
            spark.read.parquet(f"{path}/filters"),
            spark.read.parquet(f"{path}/contents"),
            shards,
            digest_bits,
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder with contents sorted by digest. A partial write cannot be loaded."""
        folder = create_output_folder(self.filters.sparkSession, path)
        self.filters.write.parquet(str(folder / "filters"))
        self.contents.sortWithinPartitions("digest").write.parquet(
            str(folder / "contents")
        )
        (folder / "layout").write_text(f"{self.shards} {self.digest_bits}")

    def insert(self, documents: DataFrame) -> DigestIndex:
        new_rows = documents.select(*self.content_columns())
        return replace(
            self,
            filters=self._changed_filters(new_rows, 1),
            contents=self.contents.union(new_rows),
        )

    def delete(self, doc_ids: DataFrame) -> DigestIndex:
        """Return an index without the documents listed in `doc_ids`. Null and unknown IDs are ignored."""
        deleted, retained = (
            self.contents.join(doc_ids.select("doc_id"), "doc_id", how)
            for how in ("semi", "anti")
        )
        return replace(
            self,
            filters=self._changed_filters(deleted, -1),
            contents=retained.select(*self.contents.columns),
        )

    def known(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `text` for documents whose text is in the index. Only filter hits are compared."""
        configure_workers(documents.sparkSession)
        queries = documents.select(*self.content_columns())
        probes = (
            queries.select("digest")
            .distinct()
            .withColumn("shard", self._shard())
            .groupBy("shard")
        )
        by_shard = (
            self.filters.select("shard", "fingerprints")
            .groupBy("shard")
            .cogroup(probes)
        )
        hits = broadcast_if_few(
            materialize(
                by_shard.applyInArrow(_probe_shard, "digest bigint"), "digest-hits"
            )
        )
        queries, stored = (
            rows.join(hits, "digest", "semi").fillna("", "text")
            for rows in (queries, self.contents)
        )
        texts = materialize(stored.select("digest", "text").distinct(), "hit-texts")
        return queries.join(texts, ["digest", "text"], "semi").select("doc_id", "text")

    def duplicates(self) -> DataFrame:
        """Return the `find_exact_duplicates` result for the currently indexed documents."""
        verified = _verify_filter_hits(self.contents, self.repeated_digests())
        return verified.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

    def repeated_digests(self) -> DataFrame:
        """Return the digests that matched on insert and are still shared by more than one document."""
        slots = self.filters.select(inline(arrays_zip("digests", "copies")))
        return slots.filter("copies > 1").selectExpr("digests AS digest")

    def content_columns(self) -> list[Column]:
        text = col("text").cast("string")
        digest = shiftrightunsigned(
            xxhash64(coalesce(text, lit(""))), 64 - self.digest_bits
        )
        return [
            digest.alias("digest"),
            col("doc_id").cast("bigint").alias("doc_id"),
            text.alias("text"),
        ]

    def _shard(self) -> Column:
        return pmod(xxhash64("digest"), self.shards)

    def _changed_filters(self, rows: DataFrame, sign: int) -> DataFrame:
        """Return updated filters. Pre-aggregating by digest and salt bounds the rows a hot key sends to its shard."""
        configure_workers(rows.sparkSession)
        counts = rows.groupBy("digest", _salt(rows.sparkSession)).count()
        changes = counts.select(
            self._shard().alias("shard"),
            "digest",
            (sign * col("count")).alias("copies"),
        )
        by_shard = self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
        return materialize(
            by_shard.applyInArrow(_update_shard, FILTERS), "digest-filters"
        )


def _verify_filter_hits(rows: DataFrame, repeated_digests: DataFrame) -> DataFrame:
    """Add deduplication result columns. Rows with a repeated digest are grouped by text in two stages.

    Rows are ranked within salted buckets, then each bucket's top row is ranked across buckets, so no
    single task receives every copy of a text. The salt includes the input partition ID, which also
    spreads copies with equal or null IDs. Only each bucket's top row keeps its text after the first stage.
    """
    repeated_digests = broadcast_if_few(
        materialize(repeated_digests, "repeated-digests")
    )
    sha256 = sha2(coalesce("text", lit("")), 256)
    unique = rows.withColumn("text_sha256", sha256).join(
        repeated_digests, "digest", "anti"
    )
    unique = unique.selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )

    hits = rows.join(repeated_digests, "digest", "semi")
    hits = hits.withColumns(
        {
            "salt": _salt(rows.sparkSession, spark_partition_id()),
            "no_text": isnull("text"),
        }
    )
    salt_window = Window.partitionBy("digest", "salt", "text").orderBy(
        desc_nulls_last("doc_id")
    )
    ranked = hits.fillna("", "text").withColumns(
        {
            "wins": row_number().over(salt_window) == 1,
            "copies": count("*").over(_unbounded_window(salt_window)),
            "text_sha256": sha256,
        }
    )
    ranked = materialize(
        ranked.withColumn("text", expr("if(wins, text, NULL)")), "copies"
    )

    text_window = Window.partitionBy("digest", "text").orderBy(
        desc_nulls_last("doc_id")
    )
    bucket_results = ranked.filter("wins").select(
        "text_sha256",
        "salt",
        first("doc_id").over(_unbounded_window(text_window)).alias("keep_id"),
        F.sum("copies").over(_unbounded_window(text_window)).alias("group_size"),
        (row_number().over(text_window) == 1).alias("best_bucket"),
    )
    verified = ranked.join(bucket_results, ["text_sha256", "salt"]).withColumns(
        {"kept": expr("wins AND best_bucket"), "text": expr("if(no_text, NULL, text)")}
    )
    return unique.union(verified.select(*unique.columns))


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _salt(spark: SparkSession, *besides_id: Column) -> Column:
    return pmod(xxhash64("doc_id", *besides_id), _shuffle_partitions(spark))


def _update_shard(stored: pa.Table, changes: pa.Table) -> pa.Table:
    if not changes.num_rows:
        return stored
    cuckoo = CuckooFilter()
    if stored.num_rows:
        slots = (
            unpack_list_array(stored[name].combine_chunks())[1].tolist()
            for name in ("digests", "copies")
        )
        cuckoo = CuckooFilter(stored["fingerprints"][0].as_py(), *slots)
    for batch in changes.to_batches(DOCUMENTS_PER_SHARD):
        for digest, delta in zip(
            batch["digest"].to_pylist(), batch["copies"].to_pylist(), strict=True
        ):
            cuckoo.change(digest, delta)
    offsets = np.array([0, len(cuckoo.digests)])
    return pa.table(
        {
            "shard": changes["shard"][:1],
            "fingerprints": [cuckoo.fingerprints.tobytes()],
            "digests": list_array(offsets, np.array(cuckoo.digests)),
            "copies": list_array(offsets, np.array(cuckoo.copies)),
        }
    )


def _probe_shard(stored: pa.Table, probes: pa.Table) -> pa.Table:
    digests = probes.select(["digest"])
    if not stored.num_rows:
        return digests.slice(0, 0)
    return digests.filter(
        may_contain(stored["fingerprints"][0].as_py(), digests["digest"].to_numpy())
    )
