"""Price file I/O for raw vendor files (one per code) and CSV lines that include their code and line number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_iso_date
from ledgerloom.functions.syntax import quoted
from ledgerloom.operators.per_key import latest_per_key
from ledgerloom.sources.formats import CSV, CSV_LINES
from ledgerloom.sources.records import with_record_numbers
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.versioned_table import VersionedTable, overwrite_table

# Maps each header field in a raw price file to its target column.
RAW_COLUMNS = {
    "date": "price_date",
    "price": "price",
    "price_f": "price_f",
    "f_factor": "f_factor",
    "bps_stock": "bps_stock",
    "dividend_stock": "dividend_stock",
    "Intrinsic Value: Projected FCF": "projected_fcf",
    "Median PS Value": "median_ps",
    "Peter Lynch Fair Value": "lynch_value",
    "Graham Number": "graham_number",
    "Earnings Power Value (EPV)": "epv",
}


def ingest_price_files(
    spark: SparkSession, raw_folder: str, table_folder: str
) -> DataFrame:
    """Overwrite the price table from the ``<code>.csv`` files and return it.

    Drops lines with invalid dates and deduplicates by code and date, keeping the last line.
    """
    schema = ", ".join(
        f"{quoted(name)} {'string' if name == 'date' else 'double'}"
        for name in RAW_COLUMNS
    )
    lines = with_record_numbers(
        CSV.reader(spark, schema).option("pathGlobFilter", "*.csv").load(raw_folder)
    ).selectExpr(
        "left(file_name, length(file_name) - length('.csv')) AS code",
        "file_line",
        f"{parse_iso_date('date')} AS price_date",
        *(
            f"{quoted(name)} AS {column}"
            for name, column in RAW_COLUMNS.items()
            if name != "date"
        ),
    )
    return overwrite_table(
        latest_per_key(
            lines.dropna(subset="price_date"), ["code", "price_date"], ["file_line"]
        ),
        table_folder,
    )


def write_price_lines(lines: DataFrame, folder: str) -> None:
    """Write one CSV line per row. Line breaks in dates are replaced with spaces, so those dates remain invalid."""
    CSV_LINES.writer(
        lines.withColumn("price_date", F.regexp_replace("price_date", "[\r\n]", " "))
    ).save(folder)


def read_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read backtest input from a table written by :func:`ingest_price_files` or from CSV files of any size."""
    if (table := VersionedTable(spark, folder)).exists():
        return table.read()
    return CSV_LINES.reader(spark, SCHEMAS["price_fair"]).load(folder)
