"""Record numbering, in read order, for text files that have no sequence column."""

from pyspark.sql import DataFrame

from ledgerloom.functions.syntax import quoted
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import aggregate_by_key
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.workspace import materialize_to_parquet

_FILE_SPLIT_KEY = ["file_name", "_path", "_offset"]


def decode_path_sql(path_expr: str) -> str:
    """Return SQL that decodes a URI-encoded path or file name reported by Spark."""
    return f"url_decode(replace({path_expr}, '+', '%2B'))"


def with_record_numbers(df: DataFrame) -> DataFrame:
    """Add ``file_name``, ``file_line`` (1-based per file) and ``record_no`` (1-based across files ordered by name).

    ``df`` must come directly from a file reader. Tasks number each split's records while reading, and offsets come from
    cumulative split row counts, so the records are never sorted and a large file can be read in parallel.
    """
    records = materialize_to_parquet(
        df.selectExpr(
            "*",
            f"{decode_path_sql('_metadata.file_name')} AS file_name",
            "_metadata.file_path AS _path",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _read_as",
        ),
        "records",
    )
    split_sizes = aggregate_by_key(
        records, _FILE_SPLIT_KEY, _first="min(_read_as)", _size="count(*)"
    )
    split_offsets = with_running_aggregates(
        split_sizes, [], _FILE_SPLIT_KEY, _through=("sum", "_size")
    ).selectExpr(
        *_FILE_SPLIT_KEY,
        "sum(_size) OVER (PARTITION BY _path ORDER BY _offset) - _size - _first + 1 AS _in_file",
        "_through - _size - _first + 1 AS _overall",
    )
    return join_per_key_aggregate(
        records,
        materialize_to_parquet(split_offsets, "splits"),
        _FILE_SPLIT_KEY,
        "inner",
    ).selectExpr(
        *map(quoted, df.columns),
        "file_name",
        "_read_as + _in_file AS file_line",
        "_read_as + _overall AS record_no",
    )
