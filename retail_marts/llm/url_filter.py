"""Match URLs against allowlists and blocklists of any size, without shuffling the pages.

Spark indexes the rules as sorted arrays of 64-bit xxhash digests, stored alongside the full keys.
Workers memory-map these files, so all tasks on a machine share one copy that is paged in on demand.
Each batch of URLs is probed by binary search, and hits are compared with the stored key to rule out
hash collisions. Lookup has two steps: the host and its parent domains are looked up to get the path
lengths of their rules, then only the path prefixes of those lengths are probed.

A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
takes precedence, then the one with the longer host; for the same host and path, `block` overrides `allow`.
Each row is evaluated independently on its full URL, regardless of length. Duplicate rows are preserved,
and an empty table produces no rows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    ifnull,
    lit,
    pmod,
    regexp_extract,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from retail_marts.llm.batches import map_column, configure_workers, concat_ranges
from retail_marts.llm.files import (
    commit_manifest,
    create_file,
    mounted_path,
    create_output_folder,
    read_manifest,
    unique_name,
)
from retail_marts.sources.paths import SharedPath

ALLOW, BLOCK = "allow", "block"
RULES_PER_SEGMENT = 500_000
MAX_COPIED_BYTES = 16 * 2**30
SPARK_XXHASH_SEED = 42

SEGMENTS_SCHEMA = "segment bigint, file string, n_bytes bigint, longest_host bigint"


@dataclass(frozen=True)
class UrlIndex:
    """A rule index stored as hash-partitioned segment files. A key's segment is its digest modulo `segments`."""

    files: dict[int, str]
    segments: int = 1
    digest_bits: int = 64
    longest_host: int = 0

    @classmethod
    def build(
        cls,
        rules_df: DataFrame,
        path: str,
        rules_per_segment: int = RULES_PER_SEGMENT,
        digest_bits: int = 64,
    ) -> UrlIndex:
        """Build an index in a new folder from rules with the columns `host`, `path` and `verdict`.

        Hosts are lowercased. A null path is treated as empty, so it matches every URL on its host. Rules
        without a host or verdict are skipped. Raises ValueError for a verdict other than `ALLOW` or `BLOCK`,
        a host containing a slash, or a non-empty path without a leading slash.
        """
        rules_df = rules_df.select(
            _ascii_lower(col("host")).alias("host"),
            ifnull("path", lit("")).alias("path"),
            "verdict",
        )
        rules_df = rules_df.filter("host <> '' AND verdict IS NOT NULL")
        is_valid = col("verdict").isin(ALLOW, BLOCK) & expr(
            "host NOT LIKE '%/%' AND (path = '' OR path LIKE '/%')"
        )
        n_rules, invalid_rule = rules_df.agg(
            count("*"), F.min(when(~is_valid, concat_ws(" ", *rules_df.columns)))
        ).first()
        if invalid_rule:
            raise ValueError(f"not a valid rule: {invalid_rule}")
        n_segments = max(math.ceil(n_rules / rules_per_segment), 1)

        # Rule keys end in "#", which never appears in a host or path, so they cannot collide with host keys.
        rule_keys_df = rules_df.groupBy(expr("host || path || '#' AS key")).agg(
            F.max("verdict").alias("verdict")
        )
        host_keys_df = rules_df.groupBy(col("host").alias("key")).agg(
            collect_set(F.length("path")).alias("path_lengths")
        )
        entries_df = rule_keys_df.unionByName(
            host_keys_df, allowMissingColumns=True
        ).withColumn("digest", shiftrightunsigned(xxhash64("key"), 64 - digest_bits))
        folder = create_output_folder(rules_df.sparkSession, path)
        output_path = str(folder)
        configure_workers(folder.spark)
        by_segment = entries_df.withColumn(
            "segment", pmod("digest", n_segments)
        ).groupBy("segment")
        segments_df = by_segment.applyInArrow(
            lambda entries: _write_segment(output_path, entries), SEGMENTS_SCHEMA
        )
        commit_manifest(
            folder,
            segments_df.withColumns(
                {"segments": lit(n_segments), "digest_bits": lit(digest_bits)}
            ),
        )
        return cls.load(folder.spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlIndex:
        """Load an index. Files on a mounted file system are mapped in place; Spark copies others to each executor's disk."""
        folder = SharedPath(spark, path).absolute()
        manifest = read_manifest(folder).collect()
        files = {entry.segment: str(folder / entry.file) for entry in manifest}
        if not manifest:
            return cls(files)
        if not mounted_path(str(folder)):
            if sum(entry.n_bytes for entry in manifest) > MAX_COPIED_BYTES:
                raise ValueError(
                    f"{path} is too large to copy to every executor; put it on a mounted file system"
                )
            for file in files.values():
                spark.sparkContext.addFile(file)
        return cls(
            files,
            manifest[0].segments,
            manifest[0].digest_bits,
            max(entry.longest_host for entry in manifest),
        )

    def winning_rules(
        self, hosts: list[str], paths: list[str]
    ) -> list[tuple[str, str] | None]:
        """Return the highest-precedence matching rule and its verdict for each URL, or None if no rule matches."""
        domains_by_host = {host: self._domains(host) for host in set(hosts)}
        path_lengths = dict(
            self._look_up(
                {domain for domains in domains_by_host.values() for domain in domains},
                "path_lengths",
            )
        )
        candidate_keys = [
            [
                f"{domain}{path[:length]}#"
                for domain in domains_by_host[host]
                for length in path_lengths.get(domain, ())
                if length <= len(path)
            ]
            for host, path in zip(hosts, paths, strict=True)
        ]
        verdicts = dict(
            self._look_up(
                {key for url_keys in candidate_keys for key in url_keys}, "verdict"
            )
        )
        best_matches = (
            max(filter(verdicts.get, url_keys), key=len, default=None)
            for url_keys in candidate_keys
        )
        return [key and (key[:-1], verdicts[key]) for key in best_matches]

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, longest first, skipping any longer than `longest_host`."""
        suffix = f".{host}"[-self.longest_host - 1 :]
        return [suffix[i + 1 :] for i, char in enumerate(suffix) if char == "."]

    def _look_up(self, keys: set[str], column: str) -> Iterator[tuple]:
        """Yield each key found in the index, paired with its value in `column`."""
        hashes = (
            xxhash.xxh64_intdigest(key, SPARK_XXHASH_SEED) >> 64 - self.digest_bits
            for key in keys
        )
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        lookup_keys = pa.array(list(keys), pa.string())
        segment_ids = digests % self.segments
        for segment_id in self.files.keys() & set(segment_ids.tolist()):
            file = self.files[segment_id]
            with pa.memory_map(
                mounted_path(file) or SparkFiles.get(file.rpartition("/")[2])
            ) as mapped_file:
                entries = pa.ipc.open_file(mapped_file).get_batch(0)
                key_indices = np.flatnonzero(segment_ids == segment_id)
                search = partial(
                    np.searchsorted, entries["digest"].to_numpy(), digests[key_indices]
                )
                starts = search("left")
                counts = search("right") - starts
                hits = entries.select(["key", column]).take(
                    concat_ranges(starts, counts)
                )
                hits = hits.filter(
                    pc.equal(
                        hits["key"], lookup_keys.take(np.repeat(key_indices, counts))
                    )
                )
                yield from zip(
                    hits["key"].to_pylist(), hits[column].to_pylist(), strict=True
                )


def evaluate_urls(
    pages_df: DataFrame, index: UrlIndex, default: str = ALLOW
) -> DataFrame:
    """Add or overwrite `host`, `path`, `rule` and `verdict`. Unmatched URLs get a null rule and the default verdict.

    The host runs from the first `://` in `url` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        ifnull(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    host = _ascii_lower(host)

    def match_batch(url_parts: pa.Array) -> pa.Array:
        matches = index.winning_rules(
            *(part.to_pylist() for part in url_parts.flatten())
        )
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    best_match = map_column(
        struct(host, path), match_batch, "struct<rule: string, verdict: string>"
    )
    verdict = coalesce(best_match["verdict"], lit(default))
    return pages_df.withColumns(
        {"host": host, "path": path, "rule": best_match["rule"], "verdict": verdict}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _write_segment(folder: str, entries: pa.Table) -> pa.Table:
    segment_id = entries["segment"][0].as_py()
    file_name = unique_name(f"rules-{segment_id:05}", "arrow")
    sorted_entries = entries.drop_columns("segment").sort_by("digest").combine_chunks()
    with create_file(f"{folder}/{file_name}") as stream, pa.ipc.new_file(
        stream, sorted_entries.schema
    ) as writer:
        writer.write_table(sorted_entries)
    longest_host = (
        pc.max(
            pc.utf8_length(sorted_entries.filter(pc.field("verdict").is_null())["key"])
        ).as_py()
        or 0
    )
    return pa.table(
        {
            "segment": [segment_id],
            "file": [file_name],
            "n_bytes": [sorted_entries.nbytes],
            "longest_host": [longest_host],
        }
    )
