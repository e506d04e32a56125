"""Incremental, reversible line-level deduplication across documents.

A :class:`LineIndex` tracks the exact document frequency of each line and stores the lines at or above the threshold
in sharded cuckoo filters. Cleaning probes the filters and verifies only the hits against the exact counts. Deleting
documents decrements the counts; lines that fall below the threshold leave the filters and are no longer removed.

Each insert or delete writes only a delta *layer*: the affected documents, their line count deltas, and the filters of
the shards in which a line crossed the threshold. The index state is obtained by merging all layers.

Texts are split on line feeds; a null or empty text is one empty line. A line's key is its 128-bit digest after
trimming ASCII whitespace and lowercasing A-Z. Blank lines are never removed. A document is identified by its
``doc_id`` (which may be null) and its text, so duplicate rows count once. Other columns pass through regardless of
their names, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import sizes_to_offsets
from ledgerloom.llm.bloom import split_by_bloom_filter
from ledgerloom.llm.columns import unique_column_name, coalesce_to_empty
from ledgerloom.llm.cuckoo import CuckooFilter
from ledgerloom.sources.tables import create_report_df
from ledgerloom.workspace import materialize

MIN_DOCUMENTS = 10
# Target probes per replica of a shard's filter. Probes are salted across the replicas.
PROBES_PER_COPY = 10_000

_LINE_KEY = ["high", "low"]
# In a layer, ``change`` and ``n_documents`` are signed deltas. ``crossing`` is 1 if a line became frequent, -1 if it
# became infrequent, and 0 otherwise. A shard with no remaining frequent lines has a null filter as a tombstone.
_SCHEMAS = {
    "members": "document struct<doc_id: long, digest: long>, change long",
    "counts": "high long, low long, n_documents long, crossing long",
    "filters": "shard long, cuckoo binary",
}
_SETTINGS_SCHEMA = "min_documents int, shards int, layers array<string>"


@dataclass(frozen=True)
class Layer:
    """The delta from one insert or delete, and the path it was loaded from, if any."""

    members: DataFrame
    counts: DataFrame
    filters: DataFrame
    path: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Layer":
        return cls(
            *(
                spark.read.schema(ddl).parquet(f"{path}/{name}")
                for name, ddl in _SCHEMAS.items()
            ),
            path,
        )

    def save(self, path: str) -> str:
        for name in _SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        return path


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document frequency per line. Updates return a new index and leave this one usable."""

    spark: SparkSession
    min_documents: int
    shards: int
    layers: tuple[Layer, ...] = ()

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = MIN_DOCUMENTS,
        shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index, by default with one shard per shuffle partition.

        A task holds one shard's frequent lines in memory at a time.
        """
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        return cls(
            spark,
            min_documents,
            shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        min_documents, shards, layer_paths = spark.read.parquet(
            f"{path}/settings"
        ).first()
        return cls(
            spark,
            min_documents,
            shards,
            tuple(Layer.load(spark, layer_path) for layer_path in layer_paths),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write cannot be loaded.

        Loaded layers are referenced by path, not copied. Save the result of :meth:`compact` for a self-contained index.
        """
        layer_paths = [
            layer.path or layer.save(f"{path}/layer-{layer_index}")
            for layer_index, layer in enumerate(self.layers)
        ]
        settings = create_report_df(
            self.spark,
            [(self.min_documents, self.shards, layer_paths)],
            _SETTINGS_SCHEMA,
        )
        settings.write.parquet(f"{path}/settings")

    @property
    def members(self) -> DataFrame:
        """The documents currently in the index."""
        return self._summed(self._log("members"), ["document"]).filter("change > 0")

    @property
    def counts(self) -> DataFrame:
        """The document frequency (``n_documents``) of each line in the indexed documents."""
        return self._summed(self._log("counts"), _LINE_KEY).filter("n_documents > 0")

    @property
    def frequent(self) -> DataFrame:
        """The lines whose count is at or above the threshold."""
        return (
            self._summed(self._log("counts").filter("crossing != 0"), _LINE_KEY)
            .filter("crossing > 0")
            .select(*_LINE_KEY)
        )

    @property
    def filters(self) -> DataFrame:
        """The latest filter for each shard that has frequent lines."""
        filters = self._log("filters")
        if len(self.layers) > 1:
            filters = filters.groupBy("shard").agg(
                F.max_by("cuckoo", "layer").alias("cuckoo")
            )
        return filters.filter("cuckoo IS NOT NULL").select("shard", "cuckoo")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with ``docs`` added, skipping documents that are already indexed."""
        return self._counted(self._against_members(docs, "left_anti"), +1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with ``docs`` removed. Rows that match no indexed ``doc_id`` and text are ignored."""
        return self._counted(self._against_members(docs, "left_semi"), -1)

    def compact(self) -> "LineIndex":
        """Return an equivalent single-layer index. Each update scans all layers, so compact every few dozen updates."""
        return replace(
            self,
            layers=(
                Layer(*map(materialize, (self.members, self.counts, self.filters))),
            ),
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from ``text``, preserving all rows and columns. Null texts stay null."""
        dropped_col = unique_column_name(docs, "dropped")
        lines_col = unique_column_name(docs, "lines")
        cleaned_text = F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            _remove_lines(F.col(lines_col), F.col(dropped_col))
        )
        return (
            self._marked(docs, lines_col, dropped_col)
            .withColumn("text", cleaned_text)
            .drop(lines_col, dropped_col)
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_lines``, zero-based ``dropped`` line numbers and cleaned ``text``."""
        annotated = self._marked(docs.select("doc_id", "text"), "lines", "dropped")
        dropped = F.coalesce("dropped", F.array().cast("array<int>"))
        return annotated.select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.sort_array(dropped).alias("dropped"),
            _remove_lines(F.col("lines"), dropped).alias("text"),
        )

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.shards)).alias("shard")

    def _log(self, name: str) -> DataFrame:
        """Union the named table across all layers, tagging each row with its ``layer`` index."""
        tables = [getattr(layer, name) for layer in self.layers]
        tables = tables or [create_report_df(self.spark, [], _SCHEMAS[name]).limit(0)]
        return reduce(
            DataFrame.union,
            (
                df.withColumn("layer", F.lit(layer_index))
                for layer_index, df in enumerate(tables)
            ),
        )

    def _summed(self, changelog: DataFrame, key: list[str]) -> DataFrame:
        if len(self.layers) <= 1:
            return changelog.drop("layer")
        return changelog.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in changelog.drop("layer", *key).columns)
        )

    def _stored(self, name: str, keys: DataFrame) -> DataFrame:
        """Sum the deltas for a superset of ``keys``. All layers are scanned, but a Bloom filter limits the shuffle."""
        changelog = self._log(name)
        return self._summed(
            (
                split_by_bloom_filter(changelog, keys.columns, keys).possible
                if self.layers
                else changelog
            ),
            keys.columns,
        )

    def _against_members(self, docs: DataFrame, how: str) -> DataFrame:
        unique_docs = (
            materialize(_deduplicate_documents(docs))
            if self.layers
            else _deduplicate_documents(docs)
        )
        members = self._stored("members", unique_docs.select("document")).filter(
            "change > 0"
        )
        return materialize(unique_docs.join(members, "document", how))

    def _counted(self, documents: DataFrame, sign: int) -> "LineIndex":
        lines = documents.select(F.inline(F.array_distinct(F.array_compact("keys"))))
        deltas = lines.groupBy(*_LINE_KEY).agg((sign * F.count("*")).alias("change"))
        deltas = materialize(deltas) if self.layers else deltas
        previous_count = F.coalesce("n_documents", F.lit(0))
        was_frequent, is_frequent = (
            (count >= self.min_documents).cast("long")
            for count in (previous_count, previous_count + F.col("change"))
        )
        counts = materialize(
            deltas.join(
                self._stored("counts", deltas.select(*_LINE_KEY)), _LINE_KEY, "left"
            ).select(
                *_LINE_KEY,
                F.col("change").alias("n_documents"),
                (is_frequent - was_frequent).alias("crossing"),
            )
        )
        members = documents.select("document", F.lit(sign).cast("long").alias("change"))
        layer = Layer(
            members, counts, self._changed_filters(counts.filter("crossing != 0"))
        )
        return replace(self, layers=(*self.layers, layer))

    def _changed_filters(self, threshold_crossings: DataFrame) -> DataFrame:
        """Return updated filters for the shards in which a line crossed the threshold."""
        affected_shards = threshold_crossings.select(self._shard()).distinct()
        unchanged = self.frequent.join(
            threshold_crossings, _LINE_KEY, "left_anti"
        ).withColumn("crossing", F.lit(0))
        lines = unchanged.select("*", self._shard()).join(
            affected_shards, "shard", "left_semi"
        )
        lines = lines.unionByName(
            threshold_crossings.select(*_LINE_KEY, "crossing", self._shard())
        ).selectExpr(
            "shard",
            "low",
            "crossing <= 0 AS was_frequent",
            "crossing >= 0 AS is_frequent",
        )
        shards = lines.groupBy("shard").cogroup(
            self.filters.join(affected_shards, "shard", "left_semi").groupBy("shard")
        )
        return materialize(
            shards.applyInArrow(_update_shard_filter, _SCHEMAS["filters"])
        )

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return lines that may be in their shard's filter. Filters are replicated in proportion to probe count."""
        keys = materialize(_extract_line_keys(docs)).select(
            "document", F.posexplode("keys").alias("line", "key")
        )
        probes = keys.filter("key IS NOT NULL").select("document", "line", "key.*")
        n_replicas = F.ceil(F.count("*") / PROBES_PER_COPY).alias("copies")
        # Safe to broadcast: at most one row per shard.
        replica_counts = F.broadcast(
            materialize(probes.groupBy(self._shard()).agg(n_replicas))
        )

        def with_salted_key(df: DataFrame, salt: Column) -> DataFrame:
            salted = df.join(replica_counts, "shard").withColumn("copy", salt)
            return salted.selectExpr(
                "* EXCEPT (shard, copies, copy)",
                f"copy * {self.shards} + shard AS route",
            )

        salted_probes = with_salted_key(
            probes.select("*", self._shard()),
            F.pmod(F.xxhash64("document", "line"), F.col("copies")),
        )
        filters = with_salted_key(
            self.filters, F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        return (
            salted_probes.unionByName(filters, allowMissingColumns=True)
            .repartition("route")
            .sortWithinPartitions("route", F.isnull("cuckoo"))
            .mapInArrow(_probe_filters, probes.schema.toNullable())
        )

    def _marked(self, docs: DataFrame, lines: str, dropped: str) -> DataFrame:
        """Add the ``lines`` and ``dropped`` columns; ``dropped`` is null for rows with no frequent lines.

        A Bloom filter lets unaffected documents bypass the join, so their texts are not shuffled.
        """
        confirmed_hits = self._hits(docs).join(self.frequent, _LINE_KEY, "left_semi")
        doc_key_col = unique_column_name(docs, "document")
        by_document = confirmed_hits.groupBy(F.col("document").alias(doc_key_col)).agg(
            F.collect_set("line").alias(dropped)
        )
        by_document = materialize(by_document)
        candidates, unaffected = split_by_bloom_filter(
            docs,
            [F.col("doc_id").cast("long")],
            by_document.select(f"{doc_key_col}.doc_id"),
        )
        joined = candidates.join(
            by_document, _document_key() == F.col(doc_key_col), "left"
        ).drop(doc_key_col)
        return joined.union(unaffected.withColumn(dropped, F.lit(None))).withColumn(
            lines, F.split(coalesce_to_empty("text"), "\n")
        )


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Index ``docs`` and remove the lines that occur in at least ``min_documents`` of them."""
    return LineIndex.empty(docs.sparkSession, min_documents).insert(docs).clean(docs)


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(coalesce_to_empty("text")).alias("digest"),
    )


def _extract_line_keys(docs: DataFrame) -> DataFrame:
    # Mark the UDF nondeterministic so that the optimiser does not duplicate the call in inferred filters.
    hash_lines_udf = F.arrow_udf(
        _hash_lines, "array<struct<high: long, low: long>>"
    ).asNondeterministic()
    return docs.select(
        _document_key().alias("document"), hash_lines_udf("text").alias("keys")
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return _extract_line_keys(docs).dropDuplicates(["document"])


def _remove_lines(lines: Column, dropped: Column) -> Column:
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return the digests of each text's normalised lines, with null for blank lines."""
    digests = bytearray()
    line_counts = []
    blank_digest = xxhash.xxh3_128_digest(b"")
    for text in texts.fill_null("").cast(pa.large_binary()):
        lines = text.as_py().lower().split(b"\n")
        digests += b"".join(map(xxhash.xxh3_128_digest, map(bytes.strip, lines)))
        line_counts.append(len(lines))
    digest_halves = np.frombuffer(digests, "<i8").reshape(-1, 2)
    is_blank = pa.array(
        (digest_halves == np.frombuffer(blank_digest, "<i8")).all(axis=1)
    )
    keys = pa.StructArray.from_arrays(
        [pa.array(half) for half in digest_halves.T], _LINE_KEY, mask=is_blank
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(line_counts).astype(np.int32), keys
    )


def _update_shard_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter with the lines that crossed the threshold, rebuilding the filter if it is full."""
    keys, was_frequent, is_frequent = (
        lines[name].to_numpy() for name in ("low", "was_frequent", "is_frequent")
    )
    if not is_frequent.any():
        return pa.table(
            {"shard": lines["shard"][:1], "cuckoo": pa.nulls(1, pa.binary())}
        )
    cuckoo = CuckooFilter(stored["cuckoo"][0].as_py()) if stored.num_rows else None
    if cuckoo:
        cuckoo.delete(keys[was_frequent & ~is_frequent])
    if not cuckoo or not cuckoo.insert(keys[is_frequent & ~was_frequent]):
        cuckoo = CuckooFilter.holding(keys[is_frequent])
    return pa.table({"shard": lines["shard"][:1], "cuckoo": [cuckoo.to_bytes()]})


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield probes that may be in their filter. Input must be sorted by route, with the filter row (if any) first."""
    cuckoo, cuckoo_route = None, None
    for batch in batches:
        routes = batch["route"].to_numpy()
        keys = batch["low"].fill_null(0).to_numpy()
        hit_mask = np.zeros(len(routes), bool)
        boundaries = [0, *(np.flatnonzero(np.diff(routes)) + 1), len(routes)]
        for start, end in zip(boundaries, boundaries[1:]):
            if batch["cuckoo"][start].is_valid:
                cuckoo = CuckooFilter(batch["cuckoo"][start].as_py())
                cuckoo_route = routes[start]
                start += 1
            if routes[end - 1] == cuckoo_route:
                hit_mask[start:end] = cuckoo.contains(keys[start:end])
        yield batch.drop_columns(["route", "cuckoo"]).filter(hit_mask)
