"""Readers for a landing folder of downloaded statement files."""

from pyspark.sql import DataFrame, SparkSession

_RECURSIVE_LISTING_CONF = "mapreduce.input.fileinputformat.input.dir.recursive"


def read_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively into one row per file, as in :func:`read_downloads`.

    Zero-length files, which Spark's scan skips, are included with a null ``body`` and ``fetched_at``.
    """
    contents_df = _read_file_contents(spark, folder)
    empty_files_df = _list_files(spark, folder).join(
        contents_df.select("path"), "path", "left_anti"
    )
    return _to_download_schema(
        contents_df.unionByName(empty_files_df, allowMissingColumns=True)
    )


def read_downloads(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read each non-empty file into one row with the ``statement_docs`` schema.

    Files are read as bytes, so malformed content cannot fail the scan. ``fetched_at`` is the file's modification
    time and ``fetch_id`` is a hash of its path.
    """
    return _to_download_schema(_read_file_contents(spark, files))


def _read_file_contents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.selectExpr(
        f"{_normalize_path_sql('path')} AS path",
        "modificationTime AS fetched_at",
        r"trim(LEADING '\ufeff' FROM make_valid_utf8(string(content))) AS body",
    )


def _to_download_schema(files_df: DataFrame) -> DataFrame:
    file_name_expr = "substring_index(path, '/', -1) AS file_name"
    return files_df.selectExpr(
        "xxhash64(path) AS fetch_id", file_name_expr, "fetched_at", "body"
    )


def _normalize_path_sql(path_expr: str) -> str:
    return f"regexp_replace({path_expr}, '^([^:]+):/+', '$1:/')"


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all file paths from the tasks' input splits, without opening files or passing data through Python.

    ``binaryFiles`` is the only Spark reader that creates splits for empty files. Its options come from the Hadoop conf.
    """
    hadoop_conf = spark._jsc.hadoopConfiguration()
    previous_value = hadoop_conf.get(_RECURSIVE_LISTING_CONF, "false")
    hadoop_conf.set(_RECURSIVE_LISTING_CONF, "true")
    try:
        paths = spark._jsc.binaryFiles(folder).keys()
    finally:
        hadoop_conf.set(_RECURSIVE_LISTING_CONF, previous_value)
    paths_dataset = spark._jsparkSession.createDataset(
        paths.rdd(), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).selectExpr(
        f"{_normalize_path_sql('value')} AS path"
    )
