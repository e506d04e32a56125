"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    divergence,
    html_extraction,
    licences,
    mixing,
    near_dedup,
    packing,
    quality,
    top_k,
    toxicity,
)
from ledgerloom.llm.line_dedup import LineIndex
from ledgerloom.sources.tables import repartition_across_cores

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
# Embeddings whose id is a multiple of this value are used as search queries.
QUERY_SAMPLE_INTERVAL = 50


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioned so that compute-heavy work uses all cores even for a single small file."""
    return repartition_across_cores(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents whose labels are held out to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity_model(_read_documents(spark, data_dir), train_labels)


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces and add a checksum of each piece's token ids."""
    pieces = packing.split_into_pieces(docs)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return near_dedup.find_near_duplicate_groups(_read_documents(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document."""
    return licences.scan_licences(_read_documents(spark, data_dir))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing.pack_pieces(
        build_checksummed_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scores = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "cues"
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return each document's line counts and a digest of its remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    report = LineIndex.empty(spark).insert(docs).report(docs)
    n_dropped = F.size("dropped").cast("long").alias("n_dropped")
    return report.select(
        "doc_id", "n_lines", n_dropped, F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, using language references fitted on the same corpus."""
    return quality.assess_quality(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the data mix."""
    return mixing.allocate_samples(
        read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_repeated", "n_marked")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in the same language and its most overrepresented terms."""
    return divergence.audit_sources(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top five neighbours by quantised inner product, excluding the query itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantise_vector(F.col("embedding")).alias("vector")
    )
    return top_k.search_top_k(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )
