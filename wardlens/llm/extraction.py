"""Main text extraction for web pages, using a suffix array over the pages of each host.

The tags and words of a host's pages are concatenated, and a suffix array finds every long substring shared by
distinct pages. Blocks covered by those substrings are treated as site boilerplate, and the unique content
between them is kept. Repetition alone is not enough in two cases, which are resolved from the page structure:

- Articles also get copied and quoted. A covered block is therefore removed only if most text in the same layout
  slot across the host is covered, or if it appears on most pages. Inside a marked article both conditions must
  hold; elsewhere in `<main>` the first must.
- Reader comments are unique, as is all text on a single-page host. Anything the markup identifies as page chrome
  (navigation, ads, comments) is removed.

A host too large for one task is split into shards, each with its own suffix array. Shard counts are aggregated
per host, and each shard receives the keys of its substrings and slots that are boilerplate at the host level.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.functions.columns import sum_columns
from wardlens.llm.arrays import slice_by_weight
from wardlens.llm.blocks import BLOCK_BYTES
from wardlens.llm.columns import null_to_empty, split_url
from wardlens.llm.host_pages import (
    NO_SUBSTRING,
    TEMPLATE_PERCENT,
    HostPages,
    BoilerplateSignals,
    classify_slots,
    classify_substrings,
)
from wardlens.llm.staging import stage_to_storage
from wardlens.operators.skew import (
    join_dimension,
    find_hot_keys,
    skew_join,
    get_shuffle_partitions,
)

# Per-row overhead added to each page's size, so that row counts stay bounded even for shards of empty pages.
_ROW_OVERHEAD_BYTES = 256

# Minimum target shard size when a host larger than the average task is split for load balancing.
_MIN_SHARD_BYTES = 2**17

# A page with at least this many duplicates is salted across all tasks instead of going to its shard's task.
_HOT_PAGE_THRESHOLD = 1000

_SUBSTRING_STATS_SCHEMA = (
    "key long, n_pages long, n_loose long, in_article boolean, is_frequent boolean"
)
_SLOT_COUNT_COLUMNS = ("words", "loose_words", "repeated_words", "template_words")
_SLOT_STATS_SCHEMA = ", ".join(f"{name} long" for name in ("key", *_SLOT_COUNT_COLUMNS))


class _Shard(NamedTuple):
    """The pages of one shard.

    `rows` holds (page id, URL, index into the distinct `pages`). `findings` holds the host-level boilerplate
    keys, or None if the host fits in a single shard.
    """

    pages: HostPages
    rows: list[tuple]
    findings: BoilerplateSignals | None

    def covered_blocks(self) -> BoilerplateSignals:
        if self.findings is None:
            return self.pages.covered_blocks(
                classify_substrings(self.pages.substring_counts(), len(self.pages))
            )
        return self.pages.covered_blocks(self.found(self.pages.substring_keys()))

    def found(self, keys: np.ndarray) -> BoilerplateSignals:
        return BoilerplateSignals(
            *(np.isin(keys, boilerplate_keys) for boilerplate_keys in self.findings)
        )


def extract_main_text(
    pages: DataFrame, min_tokens: int = 8, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Extract the main text from `pages` (page_id, url, html).

    Returns one row per input row with `page_id`, `url`, `text`, `n_chars` and `n_repeated_blocks`.

    `text` contains the retained blocks in page order, separated by a blank line, with character references decoded
    and whitespace collapsed. `n_repeated_blocks` counts the blocks removed because they are covered by substrings
    of `min_tokens` tags and words that also occur on other pages of the host. `shard_bytes` limits how much HTML a
    task holds and never affects the result.

    Null or empty HTML yields empty text. Pages may be any length. Identical pages are counted once, and a page
    whose URL is null or has no host is processed on its own. Ids may be null or duplicated, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    pages_df = _assign_shards(pages, shard_bytes)
    multi_shard_df = pages_df.where("is_divided")
    hot_pages = find_hot_keys(
        multi_shard_df, "host", "html", min_rows=_HOT_PAGE_THRESHOLD
    )
    if hot_pages:
        deduplicated_df = multi_shard_df.where(hot_pages.matches()).dropDuplicates(
            ["host", "html"]
        )
        multi_shard_df = multi_shard_df.where(~hot_pages.matches()).union(
            deduplicated_df
        )
    boilerplate_df = _find_host_boilerplate(multi_shard_df, min_tokens)
    if hot_pages:
        needs_salt = col("is_divided") & hot_pages.matches()
        salt = pmod(
            xxhash64("page_id", "url"), lit(get_shuffle_partitions(pages.sparkSession))
        )
        salted_shard = xxhash64("shard", salt)
        salted_shards_df = (
            pages_df.where(needs_salt)
            .select("shard", salted_shard.alias("part"))
            .distinct()
        )
        boilerplate_df = boilerplate_df.unionByName(
            boilerplate_df.join(salted_shards_df, "shard")
            .withColumn("shard", col("part"))
            .drop("part")
        )
        pages_df = pages_df.withColumn(
            "shard", when(needs_salt, salted_shard).otherwise(col("shard"))
        )
    schema = (
        StructType([pages_df.schema["page_id"]])
        .add("url", "string")
        .add("text", "string")
        .add("n_removed", "long")
    )
    return _map_shards(
        pages_df, boilerplate_df, min_tokens, _extract_shard_texts, schema.toNullable()
    ).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        col("n_removed").alias("n_repeated_blocks"),
    )


def _assign_shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign hashed `host` and `shard` keys to each page. Identical pages of a host get the same shard."""
    host, _, _ = split_url(null_to_empty("url"))
    host_key = when(host == "", xxhash64("page_id", "url", "html")).otherwise(
        xxhash64(host)
    )
    keyed_df = pages.select(
        "page_id",
        col("url").cast("string"),
        null_to_empty("html").alias("html"),
        host_key.alias("host"),
    )
    host_sizes_df = stage_to_storage(
        keyed_df.groupBy("host").agg(
            F.sum(octet_length("html") + _ROW_OVERHEAD_BYTES).alias("size")
        )
    )
    bytes_per_task = (
        host_sizes_df.agg(F.sum("size")).first()[0] or 0
    ) // get_shuffle_partitions(pages.sparkSession)
    n_shards = ceil(
        col("size") / min(shard_bytes, max(bytes_per_task, _MIN_SHARD_BYTES))
    )
    large_hosts_df = host_sizes_df.where(n_shards > 1).select(
        "host", n_shards.alias("n_shards")
    )
    return join_dimension(
        keyed_df, large_hosts_df, "host", "left", spread_by="url"
    ).select(
        *keyed_df.columns,
        xxhash64("host", pmod(xxhash64("html"), "n_shards")).alias("shard"),
        isnotnull("n_shards").alias("is_divided"),
    )


def _find_host_boilerplate(pages: DataFrame, min_tokens: int) -> DataFrame:
    """Return each shard's substring and slot keys that are classified `repeated` or `template` at the host level."""
    shard_stats_df, substrings_df = _count_substrings(pages, min_tokens)
    boilerplate_df = stage_to_storage(
        _collect_keys_by_shard(shard_stats_df, substrings_df)
    )
    # Template text outside marked articles is removed regardless of its slot, so other hosts need no slot counts.
    hosts_df = (
        substrings_df.where(col("repeated") | (col("template") & col("in_article")))
        .select("host")
        .distinct()
    )
    if hosts_df.isEmpty():
        return boilerplate_df
    host_pages_df = join_dimension(
        pages, hosts_df, "host", "left_semi", spread_by="shard"
    )
    slot_stats_df = stage_to_storage(
        _map_shards(
            host_pages_df,
            boilerplate_df,
            min_tokens,
            _emit_slot_stats,
            StructType.fromDDL(_SLOT_STATS_SCHEMA),
        )
    )
    totals_df = slot_stats_df.groupBy("host", "key").agg(
        *sum_columns(*_SLOT_COUNT_COLUMNS)
    )
    return boilerplate_df.union(
        stage_to_storage(
            _collect_keys_by_shard(
                slot_stats_df,
                totals_df.withColumns(classify_slots(totals_df)._asdict()),
            )
        )
    )


def _count_substrings(pages: DataFrame, min_tokens: int) -> tuple[DataFrame, DataFrame]:
    """Return the per-shard substring statistics and the classified host-level totals.

    A substring on most pages of a host must be on most pages of at least one shard. Shards emit every substring
    that reaches half that frequency, so usually all of them count it. If any shard omitted it, the host is
    recounted without the frequency filter.
    """

    def compute_shard_stats(df: DataFrame, min_percent: int) -> DataFrame:
        emit_stats = partial(_emit_substring_stats, min_percent=min_percent)
        return stage_to_storage(
            _map_shards(
                df,
                None,
                min_tokens,
                emit_stats,
                StructType.fromDDL(_SUBSTRING_STATS_SCHEMA),
            )
        )

    shard_stats_df = compute_shard_stats(pages, TEMPLATE_PERCENT // 2)
    totals_df = _aggregate_substring_stats(shard_stats_df)
    undercounted_hosts_df = totals_df.where("is_undercounted").select("host").distinct()
    if undercounted_hosts_df.isEmpty():
        return shard_stats_df, totals_df
    recounted_df = compute_shard_stats(
        join_dimension(
            pages, undercounted_hosts_df, "host", "left_semi", spread_by="shard"
        ),
        min_percent=0,
    )
    shard_stats_df = join_dimension(
        shard_stats_df, undercounted_hosts_df, "host", "left_anti", spread_by="shard"
    ).unionByName(recounted_df)
    return shard_stats_df, _aggregate_substring_stats(shard_stats_df)


def _aggregate_substring_stats(shard_stats_df: DataFrame) -> DataFrame:
    shard_sizes_df = shard_stats_df.where(isnull("key"))
    hosts_df = stage_to_storage(
        shard_sizes_df.groupBy("host").agg(
            F.sum("n_pages").alias("host_pages"), count("*").alias("n_shards")
        )
    )
    flag_aggs = (F.max(name).alias(name) for name in ("in_article", "is_frequent"))
    aggregated_df = (
        shard_stats_df.where(isnotnull("key"))
        .groupBy("host", "key")
        .agg(
            *sum_columns("n_pages", "n_loose"),
            *flag_aggs,
            count("*").alias("n_reports"),
        )
        .where(col("is_frequent") | (col("n_loose") > 1))
    )
    totals_df = join_dimension(
        stage_to_storage(aggregated_df), hosts_df, "host", spread_by="key"
    )
    is_undercounted = col("is_frequent") & (col("n_reports") < col("n_shards"))
    signal_columns = classify_substrings(totals_df, col("host_pages"))._asdict()
    return totals_df.withColumns({**signal_columns, "is_undercounted": is_undercounted})


def _collect_keys_by_shard(
    shard_stats_df: DataFrame, classified_df: DataFrame
) -> DataFrame:
    """Collect boilerplate keys per shard. A shard only receives keys it emitted, so its size bounds the lists."""
    boilerplate_keys_df = classified_df.where(col("repeated") | col("template")).select(
        "host", "key", *BoilerplateSignals._fields
    )
    return (
        skew_join(
            shard_stats_df.select("host", "key", "shard"),
            boilerplate_keys_df,
            ["host", "key"],
            spread_by="shard",
        )
        .groupBy("shard")
        .agg(
            *(
                collect_list(when(col(signal), col("key"))).alias(signal)
                for signal in BoilerplateSignals._fields
            )
        )
    )


def _map_shards(
    pages: DataFrame,
    boilerplate_df: DataFrame | None,
    min_tokens: int,
    shard_fn: Callable[[_Shard], Iterator[list]],
    schema: StructType,
) -> DataFrame:
    """Co-partition pages and boilerplate keys by shard, and apply `shard_fn` to each shard.

    `shard_fn` yields lists of columns matching `schema`; the `host` and `shard` columns are appended.
    """
    output_schema = StructType(list(schema)).add("host", "long").add("shard", "long")
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 16)
            for row in batch.slice(i, 16).to_pylist()
        )
        for shard, shard_rows in groupby(rows, key=itemgetter("shard")):
            html_to_index, page_rows, boilerplate_keys = (
                {},
                [],
                BoilerplateSignals([], []),
            )
            for row in shard_rows:
                if row["html"] is None:
                    boilerplate_keys = BoilerplateSignals(
                        boilerplate_keys.repeated + row["repeated"],
                        boilerplate_keys.template + row["template"],
                    )
                else:
                    page_rows.append(
                        (
                            row["page_id"],
                            row["url"],
                            html_to_index.setdefault(row["html"], len(html_to_index)),
                        )
                    )
                    host, is_divided = row["host"], row["is_divided"]
            if page_rows:
                host_signals = (
                    BoilerplateSignals(
                        *(np.array(keys, np.int64) for keys in boilerplate_keys)
                    )
                    if is_divided
                    else None
                )
                for columns in shard_fn(
                    _Shard(
                        HostPages(list(html_to_index), min_tokens),
                        page_rows,
                        host_signals,
                    )
                ):
                    key_columns = [
                        np.full(len(columns[0]), key) for key in (host, shard)
                    ]
                    yield pa.record_batch([*columns, *key_columns], schema=arrow_schema)

    return (
        (
            pages
            if boilerplate_df is None
            else pages.unionByName(boilerplate_df, allowMissingColumns=True)
        )
        .repartition(get_shuffle_partitions(pages.sparkSession), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(process_partition, output_schema)
    )


def _emit_substring_stats(shard: _Shard, min_percent: int) -> Iterator[list]:
    """Yield the page count under a null key, then statistics for substrings that are frequent or in loose text."""
    n_shard_pages = len(shard.pages)
    yield [[None], [n_shard_pages], [0], [False], [False]]
    keys = shard.pages.substring_keys()
    counts = shard.pages.substring_counts()
    is_candidate = (counts["n_loose"] > 0) | (
        100 * counts["n_pages"] >= min_percent * n_shard_pages
    )
    indices = np.flatnonzero(is_candidate & counts["is_first"] & (keys != NO_SUBSTRING))
    n_pages, n_loose, in_article = (
        counts[name][indices] for name in ("n_pages", "n_loose", "in_article")
    )
    yield [
        keys[indices],
        n_pages,
        n_loose,
        in_article,
        100 * n_pages >= TEMPLATE_PERCENT * n_shard_pages,
    ]


def _emit_slot_stats(shard: _Shard) -> Iterator[list]:
    counts = shard.pages.slot_counts(shard.covered_blocks())
    yield [shard.pages.slot_keys, *(counts[name] for name in _SLOT_COUNT_COLUMNS)]


def _extract_shard_texts(shard: _Shard) -> Iterator[list]:
    pages = shard.pages
    block_signals = shard.covered_blocks()
    slot_signals = (
        classify_slots(pages.slot_counts(block_signals))
        if shard.findings is None
        else shard.found(pages.slot_keys)
    )
    extracted = list(pages.main_texts(block_signals, slot_signals))
    rows = [
        (page_id, url, *extracted[page_index])
        for page_id, url, page_index in shard.rows
    ]
    for batch_slice in slice_by_weight(
        np.array([len(text) + _ROW_OVERHEAD_BYTES for _, _, text, _ in rows]),
        BLOCK_BYTES,
    ):
        yield [list(column) for column in zip(*rows[batch_slice])]
