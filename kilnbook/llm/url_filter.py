"""URL allowlists and blocklists, stored as sorted arrays of xxHash64 digests that executors memory-map.

The operating system shares the mapped pages between tasks on a machine and loads them on demand, so a list can
exceed a task's memory. Lookups require no shuffle or join of the URLs.
"""

import math
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.arrays import run_start_mask, concat_ranges, to_struct_array
from kilnbook.llm.frames import with_derived_columns
from kilnbook.llm.tasks import batch_udf
from kilnbook.operators.tuning import evaluate_once, unique_column_name
from kilnbook.session import stored
from kilnbook.sources.filesystem import resolve_file_system

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class RuleIndex:
    """Metadata for a rule list: its shard files and the distinct host label counts and path lengths of its rules."""

    folder: str
    n_shards: int
    files: dict[int, str]
    host_depths: list[int]
    path_lengths: list[int]


def build_rule_index(
    rules: DataFrame, folder: str, rules_per_shard: int = 1_000_000
) -> RuleIndex:
    """Write ``rules`` (``host``, ``path``, ``verdict``) to a shared ``folder`` as Arrow files sorted by digest.

    A null path is treated as empty and matches every URL on the host. If a rule has conflicting verdicts, ``block``
    takes precedence. Rows are dropped as invalid if the host is missing, a non-empty path does not start with ``/``,
    or the verdict is neither ``allow`` nor ``block``.
    """
    normalised = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    is_valid = is_well_formed & F.col("verdict").isin("allow", "block")
    distinct_rules = stored(
        normalised.filter(is_valid)
        .groupBy("host", "path")
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )
    n_rules, depths, lengths = distinct_rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    n_shards = max(1, math.ceil(n_rules / rules_per_shard))

    def write_shard(shard: pa.Table) -> pa.Table:
        filename = f"url-rules-{uuid.uuid4().hex}.arrow"
        table = shard.drop_columns("shard").sort_by("digest").combine_chunks()
        fs, path = resolve_file_system(folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}") as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        return pa.table({"shard": shard["shard"][:1], "name": [filename]})

    rule = F.concat("host", "path")
    entries = distinct_rules.select(
        _digest(rule).alias("digest"), rule.alias("rule"), "blocks"
    )
    shards = entries.withColumn("shard", F.pmod("digest", F.lit(n_shards))).groupBy(
        "shard"
    )
    shard_files = shards.applyInArrow(write_shard, "shard long, name string").collect()
    return RuleIndex(
        folder,
        n_shards,
        dict(map(tuple, shard_files)),
        sorted(depths, reverse=True),
        sorted(lengths),
    )


def with_url_verdicts(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the parsed ``host`` and ``path``, the matching ``rule`` and the ``verdict`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from the host to ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains by path prefix. The
    longest match takes precedence, with ties broken by the longer host. If no rule matches, ``rule`` is null and
    the verdict is ``default``. Each row is evaluated independently, regardless of URL length.
    """
    for filename in index.files.values():
        pages.sparkSession.sparkContext.addFile(f"{index.folder}/{filename}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lookup_udf = batch_udf(
        partial(_find_longest_match, index), "rule string, blocks boolean"
    )

    def build_verdict_columns(match: Column) -> dict[str, Column]:
        verdict = (
            F.when(match["blocks"], "block")
            .when(~match["blocks"], "allow")
            .otherwise(default)
        )
        return {"rule": match["rule"], "verdict": verdict}

    candidates_col = unique_column_name(pages)
    parsed = evaluate_once(
        pages.withColumns({"host": _ascii_lower(host), "path": path}),
        **{candidates_col: _candidate_rules(index)},
    )
    return with_derived_columns(
        parsed, lookup_udf(candidates_col), build_verdict_columns
    ).drop(candidates_col)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def _digest(rule: Column) -> Column:
    return F.xxhash64(rule)


def _candidate_rules(index: RuleIndex) -> Column:
    """Build a row's candidate rules and digests for each indexed host depth and path length, longest host first."""
    depths, lengths = (
        F.lit(np.array(sizes, np.int32))
        for sizes in (index.host_depths, index.path_lengths)
    )

    def build_candidates(depth: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -depth)
        return F.transform(
            lengths, lambda length: F.concat(suffix, F.left("path", length))
        )

    rules = F.array_distinct(F.flatten(F.transform(depths, build_candidates)))
    return F.transform(
        rules, lambda rule: F.struct(_digest(rule).alias("digest"), rule.alias("rule"))
    )


def _find_longest_match(index: RuleIndex, fitting: pa.ListArray) -> pa.Array:
    digests = fitting.flatten().field("digest").to_numpy()
    rules = fitting.flatten().field("rule")
    is_match, is_blocked = np.zeros((2, len(rules)), bool)
    for shard, filename in index.files.items():
        with pa.memory_map(SparkFiles.get(filename)) as mapped_file:
            entries = pa.ipc.open_file(mapped_file).get_batch(0)
            probes = np.flatnonzero(digests % index.n_shards == shard)
            keys = entries["digest"].to_numpy()
            starts, ends = (
                np.searchsorted(keys, digests[probes], side)
                for side in ("left", "right")
            )
            probes, hits = np.repeat(probes, ends - starts), entries.take(
                concat_ranges(starts, ends - starts)
            )
            is_exact_match = np.asarray(pc.equal(hits["rule"], rules.take(probes)))
            is_match[probes[is_exact_match]] = True
            is_blocked[probes[is_exact_match]] = np.asarray(hits["blocks"])[
                is_exact_match
            ]

    matches = np.flatnonzero(is_match)
    row_ids = np.repeat(np.arange(len(fitting)), fitting.value_lengths())
    matches = matches[
        np.lexsort((-pc.utf8_length(rules).to_numpy()[matches], row_ids[matches]))
    ]
    matches = matches[run_start_mask(row_ids[matches])]
    longest_matches = np.full(len(fitting), -1)
    longest_matches[row_ids[matches]] = matches
    longest_matches = pa.array(longest_matches, mask=longest_matches < 0)
    return to_struct_array(
        rule=rules.take(longest_matches),
        blocks=pa.array(is_blocked).take(longest_matches),
    )
