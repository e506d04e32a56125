"""Main-text extraction that detects each host's boilerplate from text repeated across its pages.

Each block is tokenized as a token for its tag path followed by its words. The token streams of a host's pages are
concatenated, and a suffix array finds the runs of ``min_run`` or more tokens shared by different pages.
:mod:`~ledgerloom.llm.main_text` removes the blocks covered by those runs and keeps the unique ones.

A large host is hash-partitioned into shards, each with its own suffix array. If a run meets the host-level frequency
threshold, half of the required pages must be in shards where it reaches at least half that frequency. The suffix arrays
therefore emit such runs as candidates, which are then counted across all shards. The result is exact at any shard size,
and article text is never shuffled as individual runs.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import sizes_to_offsets, split_words, rolling_hashes
from ledgerloom.llm.columns import coalesce_to_empty
from ledgerloom.llm.html_blocks import Block, parse_page_blocks
from ledgerloom.llm.main_text import (
    KEPT,
    MARKED,
    REPEATED,
    RepetitionStats,
    classify_blocks,
)
from ledgerloom.llm.suffix_array import build_suffix_intervals
from ledgerloom.workspace import materialize_to_parquet

SHARD_BYTES = 2 << 20
# Per-page overhead added to the HTML size, which also bounds the number of pages in a shard.
_PAGE_BYTES = 256
# Maximum number of shards that a single task replicates a host's runs to.
_SHARDS_PER_LANE = 64
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SHARD_RUNS_SCHEMA = "host string, host_pages long, shards long, run long, pages long, least long, most long"
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_repeated long, n_marked long"
)
_EXPLAINED_SCHEMA = "page_id long, position long, text string, repeated_words long, template_words long, fate string"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A run of ``min_run`` tokens is *repeated* if it occurs on at least two pages with different content and on
    ``repeated_percent`` of the host's pages. It is *template* if it also occurs on at least ``template_pages`` pages
    and ``template_percent`` of the host's pages. A block gets either label if such runs cover ``min_cover`` of its words.
    """

    min_run: int = 8
    min_cover: float = 0.6
    repeated_percent: int = 1
    template_pages: int = 5
    template_percent: int = 80


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract the main ``text`` for each row of ``page_id``, ``url`` and ``html``, joining blocks with two newlines.

    ``n_repeated`` counts the blocks removed as repeats, and ``n_marked`` the unique blocks removed based on their
    markup. ``shard_bytes`` does not affect the result, and other columns are ignored.

    Null or empty HTML yields empty text, and an empty input yields no rows. Pages with no host in their ``url`` are
    treated as one host. Duplicate rows are preserved, and pages with identical content never cause each other's text
    to be flagged as boilerplate. If regions tie on the amount of rare text, the first is chosen as the main region.
    """
    return _apply_with_repeated_runs(
        pages, boilerplate, shard_bytes, _PageShard.texts, _EXTRACTED_SCHEMA
    )


def explain_blocks(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per block with its repeated and template word counts and its extraction outcome (``fate``)."""
    return _apply_with_repeated_runs(
        pages, boilerplate, shard_bytes, _PageShard.explained, _EXPLAINED_SCHEMA
    )


def _apply_with_repeated_runs(
    pages: DataFrame,
    config: BoilerplateConfig,
    shard_bytes: int,
    output_fn: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Apply ``output_fn`` to each shard with its host's repeated runs. All three passes reuse one shuffle."""
    shards = _shard_pages(pages, shard_bytes)

    def apply_to_shards(
        runs: DataFrame, shard_fn: Callable[..., dict], schema_ddl: str
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def process_shard(rows: pa.Table, host_runs: pa.Table) -> pa.Table:
            should_skip = not rows.num_rows or (
                shard_fn is not output_fn and not host_runs.num_rows
            )
            return (
                arrow_schema.empty_table()
                if should_skip
                else pa.table(
                    shard_fn(_PageShard(rows, config, host_runs)), arrow_schema
                )
            )

        return shards.cogroup(_replicate_runs_to_shards(runs)).applyInArrow(
            process_shard, schema_ddl
        )

    min_pages_x100 = F.greatest(
        F.lit(200), config.repeated_percent * F.col("host_pages")
    )
    candidates = _aggregate_run_counts(
        shards.applyInArrow(
            lambda rows: pa.table(_PageShard(rows, config).nominees()),
            _SHARD_RUNS_SCHEMA,
        )
    )
    run_counts = _aggregate_run_counts(
        apply_to_shards(
            candidates.where(200 * F.col("pages") >= min_pages_x100),
            _PageShard.counts,
            _SHARD_RUNS_SCHEMA,
        )
    )
    return apply_to_shards(
        run_counts.where(
            (100 * F.col("pages") >= min_pages_x100) & F.col("pages_differ")
        ),
        output_fn,
        schema,
    )


def _shard_pages(pages: DataFrame, shard_bytes: int) -> GroupedData:
    """Parse pages and group them by ``host`` and ``shard``. Rows of multi-shard hosts carry page and shard counts."""
    host = F.lower(F.regexp_extract(coalesce_to_empty("url"), _HOST_PATTERN, 1))
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        coalesce_to_empty("html").alias("html"),
        host.alias("host"),
    )
    n_shards = F.ceil(F.sum(F.octet_length("html") + _PAGE_BYTES) / shard_bytes).alias(
        "shards"
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(F.count("*").alias("host_pages"), n_shards)
        .where("shards > 1")
    )
    shard_id = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("shards", F.lit(1))
    )
    sharded_pages = pages.join(
        materialize_to_parquet(large_hosts.hint("rebalance"), "hosts"), "host", "left"
    ).withColumn("shard", shard_id)
    parsed_pages = sharded_pages.withColumn(
        "blocks", F.arrow_udf(_parse_and_compress_blocks, "binary")("html")
    )
    return parsed_pages.drop("html").groupBy("host", "shard")


def _parse_and_compress_blocks(pages: pa.Array) -> pa.Array:
    """Parse each page into blocks and serialize them as compressed JSON for the shuffle."""
    compressor = zstandard.ZstdCompressor(level=1)
    decoded = (
        html.as_py().decode(errors="replace") for html in pages.cast(pa.large_binary())
    )
    serialized = (
        json.dumps(
            parse_page_blocks(html), ensure_ascii=False, separators=(",", ":")
        ).encode()
        for html in decoded
    )
    return pa.array([compressor.compress(blocks) for blocks in serialized], pa.binary())


def _aggregate_run_counts(runs: DataFrame) -> DataFrame:
    pages_differ = (F.min("least") < F.max("most")).alias("pages_differ")
    return runs.groupBy("host", "host_pages", "shards", "run").agg(
        F.sum("pages").alias("pages"), pages_differ
    )


def _replicate_runs_to_shards(runs: DataFrame) -> GroupedData:
    """Collect each host's ``runs`` into a sorted list and replicate it to each of the host's shards.

    The list is bounded because each run must occur on a fixed fraction of the host's pages. By default it holds at
    most 200 pages' worth of runs.
    """

    def explode_shard_range(start: Column, end: Column, step: int) -> Column:
        return F.explode(
            F.sequence(start, F.least(end, F.col("shards")) - 1, F.lit(step))
        )

    runs_by_host = runs.groupBy("host", "shards").agg(
        F.sort_array(F.collect_list(F.struct("run", "pages"))).alias("runs")
    )
    runs_by_lane = runs_by_host.withColumn(
        "lane", explode_shard_range(F.lit(0), F.col("shards"), _SHARDS_PER_LANE)
    ).repartition("host", "lane")
    shard_id = explode_shard_range(F.col("lane"), F.col("lane") + _SHARDS_PER_LANE, 1)
    return runs_by_lane.select("host", shard_id.alias("shard"), "runs").groupBy(
        "host", "shard"
    )


class _PageShard:
    """One shard of a host's pages as a single token stream, with the ``host_runs`` replicated to it."""

    def __init__(
        self,
        rows: pa.Table,
        config: BoilerplateConfig,
        host_runs: pa.Table | None = None,
    ):
        self._rows = rows
        self._rules = config
        self._sent = host_runs
        self._host_pages = rows["host_pages"][0].as_py() or rows.num_rows
        decompress = zstandard.ZstdDecompressor().decompress
        self._pages = [
            list(map(Block._make, json.loads(decompress(page))))
            for page in rows["blocks"].to_pylist()
        ]
        blocks = [
            f"<{block.place}> {block.text}" for page in self._pages for block in page
        ]
        self._stream = split_words(pa.array(blocks, pa.string()))
        self._page_bounds = self._stream.bounds[
            sizes_to_offsets([len(page) for page in self._pages])
        ]
        self._page_at = np.repeat(
            np.arange(len(self._pages)), np.diff(self._page_bounds)
        )

    def nominees(self) -> dict:
        """Find candidate runs: suffix array intervals whose page frequency exceeds half the repeat threshold."""
        suffix_array, interval_starts = build_suffix_intervals(
            self._stream.codes, self._rules.min_run
        )
        min_pages_x100 = max(200, self._rules.repeated_percent * self._host_pages)
        page_threshold = min_pages_x100 * len(self._pages) // (200 * self._host_pages)
        sizes = np.diff(interval_starts, append=len(suffix_array))
        return self._tallied(
            self._within_pages(suffix_array[np.repeat(sizes > page_threshold, sizes)]),
            page_threshold,
        )

    def counts(self) -> dict:
        """Count the pages in this shard that contain each replicated run."""
        return self._tallied(self._occurrences[0], 0)

    def texts(self) -> dict:
        labels_by_page = self._fates()
        retained_texts = (
            (block.text for block, label in zip(*page) if label == KEPT)
            for page in zip(self._pages, labels_by_page)
        )
        return {
            "page_id": self._rows["page_id"],
            "url": self._rows["url"],
            "text": list(map("\n\n".join, retained_texts)),
            "n_repeated": [labels.count(REPEATED) for labels in labels_by_page],
            "n_marked": [labels.count(MARKED) for labels in labels_by_page],
        }

    def explained(self) -> dict:
        _, _, repeated_words, template_words = self._cover
        return {
            "page_id": self._rows["page_id"].take(
                self._page_at[self._stream.bounds[:-1]]
            ),
            "position": [
                position for page in self._pages for position in range(len(page))
            ],
            "text": [block.text for page in self._pages for block in page],
            "repeated_words": repeated_words,
            "template_words": template_words,
            "fate": [label for labels in self._fates() for label in labels],
        }

    @cached_property
    def _run_keys(self) -> np.ndarray:
        """Rolling hash of the run starting at each token. Identical runs have the same hash in every shard."""
        return rolling_hashes(self._stream.hashes(), self._rules.min_run).view(np.int64)

    def _within_pages(self, starts: np.ndarray) -> np.ndarray:
        return starts[
            starts + self._rules.min_run <= self._page_bounds[self._page_at[starts] + 1]
        ]

    def _tallied(self, starts: np.ndarray, page_threshold: int) -> dict:
        """Return page counts and min/max page digests for runs at ``starts`` on more than ``page_threshold`` pages."""
        digests = np.array(
            [_content_digest(page) for page in self._pages], np.uint64
        ).view(np.int64)
        page = self._page_at[starts]
        occurrences = pa.table(
            {"run": self._run_keys[starts], "page": page, "digest": digests[page]}
        )
        by_run = occurrences.group_by("run", use_threads=False)
        runs = by_run.aggregate(
            [("page", "count_distinct"), ("digest", "min"), ("digest", "max")]
        )
        runs = runs.filter(runs["page_count_distinct"].to_numpy() > page_threshold)
        host_values = (
            self._rows["host"][0],
            self._host_pages,
            self._rows["shards"][0].as_py() or 1,
        )
        host_columns = {
            name: pa.repeat(value, runs.num_rows)
            for name, value in zip(("host", "host_pages", "shards"), host_values)
        }
        column_mapping = {
            "run": "run",
            "pages": "page_count_distinct",
            "least": "digest_min",
            "most": "digest_max",
        }
        return host_columns | {
            name: runs[column] for name, column in column_mapping.items()
        }

    @cached_property
    def _occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets of the replicated runs in this shard, and the aggregated page count for each."""
        if not self._sent.num_rows:
            return np.zeros(0, int), np.zeros(0, int)
        runs, pages = (
            field.to_numpy() for field in self._sent["runs"][0].values.flatten()
        )
        run_indices = np.minimum(np.searchsorted(runs, self._run_keys), len(runs) - 1)
        starts = self._within_pages(np.flatnonzero(runs[run_indices] == self._run_keys))
        return starts, pages[run_indices[starts]]

    @cached_property
    def _cover(self) -> list[np.ndarray]:
        """Word counts per block: total, weighted by inverse page frequency, in repeated runs, and in template runs."""
        config, (starts, pages), block_starts = (
            self._rules,
            self._occurrences,
            self._stream.bounds[:-1],
        )
        page_freq, is_word = np.ones((2, len(self._page_at)), np.int64)
        for offset in range(config.min_run):
            page_freq[starts + offset] = np.maximum(page_freq[starts + offset], pages)
        is_word[block_starts] = 0
        is_template = (page_freq >= config.template_pages) & (
            100 * page_freq >= config.template_percent * self._host_pages
        )
        return [
            np.add.reduceat(is_word * weight, block_starts)
            for weight in (1, 1 / page_freq, page_freq > 1, is_template)
        ]

    def _fates(self) -> list[list[str]]:
        n_words, rare_words, *covered_counts = self._cover
        coverage_flags = (
            (n_covered >= self._rules.min_cover * n_words).tolist()
            for n_covered in covered_counts
        )
        block_stats = map(
            RepetitionStats,
            n_words.tolist(),
            rare_words.round(9).tolist(),
            *coverage_flags,
        )
        return [
            classify_blocks(page, list(islice(block_stats, len(page))))
            for page in self._pages
        ]


def _content_digest(page: list[Block]) -> int:
    """Hash a page's text, excluding definite boilerplate so that pages with the same content have the same digest."""
    return xxhash.xxh3_64_intdigest(
        "\n".join(block.text for block in page if not block.is_furniture).encode()
    )
