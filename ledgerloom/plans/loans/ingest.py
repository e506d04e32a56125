"""Read and clean the bank's GB2312 CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.syntax import sql_literal, names
from ledgerloom.operators.joins import join_per_key_aggregate
from ledgerloom.operators.per_key import earliest_per_key
from ledgerloom.operators.profile import profile_columns
from ledgerloom.operators.running import with_running_aggregates
from ledgerloom.sources.formats import GB2312_CSV, gb2312_enabled
from ledgerloom.sources.records import with_record_numbers
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.versioned_table import VersionedTable, overwrite_table

# Records that match on these columns are duplicate submissions of the same loan.
LOAN_DEDUP_KEY = (
    "cust_id",
    "loan_type",
    "loan_term",
    "start_date",
    "end_date",
    "loan_amt",
    "undisbursed_amt",
    "business_type_code",
)
# Nulls in these columns are treated as a separate category.
UNKNOWN_CODES = {"interest_payment": 9, "credit_level": 9}
# Columns that are redundant code descriptions or mostly empty.
UNUSED_COLUMNS = (
    "business_type_name",
    "marriage_interpret",
    "edu_level",
    "monthly_income",
    "job",
    "industry",
)

NUMERIC_COLUMNS = (
    "loan_term",
    "loan_amt",
    "undisbursed_amt",
    "interest_rate",
    "monthly_income",
    "age",
)


def write_export(records: DataFrame, folder: str) -> None:
    """Write loan records to a new folder in the bank's format."""
    with gb2312_enabled(records.sparkSession):
        GB2312_CSV.writer(records).save(folder)


def read_export(
    spark: SparkSession, folder: str, splittable: bool = False
) -> DataFrame:
    """Read a CSV export that has line numbers, or a table written by :func:`store_numbered_export`.

    Both this call and any action on the result must run inside ``gb2312_enabled``. Set ``splittable`` only if the
    export has no multiline fields; it lets multiple tasks read one large file in parallel.
    """
    if (table := VersionedTable(spark, folder)).exists():
        return table.read()
    return (
        GB2312_CSV.splittable(splittable)
        .reader(spark, SCHEMAS["loan_details"])
        .load(folder)
    )


def store_numbered_export(
    spark: SparkSession, export_folder: str, table_folder: str, splittable: bool = False
) -> DataFrame:
    """Add ``line_no`` to a raw export that lacks it, numbering records in file name order, and write it to a table."""
    numbered_schema = StructType.fromDDL(SCHEMAS["loan_details"])
    raw_schema = StructType(
        [field for field in numbered_schema if field.name != "line_no"]
    )
    with gb2312_enabled(spark):
        records = with_record_numbers(
            GB2312_CSV.splittable(splittable)
            .reader(spark, raw_schema)
            .load(export_folder)
        )
    return overwrite_table(
        records.withColumnRenamed("record_no", "line_no").select(numbered_schema.names),
        table_folder,
    )


def find_resubmissions(records: DataFrame) -> DataFrame:
    """Return the duplicates :func:`clean_loans` drops, with the original's record number and the changed columns."""
    non_key_columns = sorted(set(records.columns) - {"line_no", *LOAN_DEDUP_KEY})
    keyed = records.selectExpr(
        f"struct({names(LOAN_DEDUP_KEY)}) AS loan",
        "line_no",
        f"struct({names(non_key_columns)}) AS now",
    )
    originals = earliest_per_key(keyed, ["loan"], ["line_no"]).toDF(
        "loan", "first_record_no", "was"
    )
    duplicates = with_running_aggregates(
        keyed, ["loan"], ["line_no"], submission_no=("sum", "1")
    ).filter("submission_no > 1")
    changed_columns_sql = ", ".join(
        f"IF(now.{column} <=> was.{column}, NULL, {sql_literal(column)})"
        for column in non_key_columns
    )
    return join_per_key_aggregate(duplicates, originals, ["loan"], "inner").selectExpr(
        "line_no AS record_no",
        "loan.cust_id",
        "first_record_no",
        "submission_no",
        f"array_compact(array({changed_columns_sql})) AS changed_columns",
    )


def profile_export(records: DataFrame) -> DataFrame:
    """Profile the raw export: row count, data types, missing values and summary statistics."""
    return profile_columns(records.drop("line_no"), identifiers=["cust_id"])


def clean_loans(records: DataFrame) -> DataFrame:
    """Deduplicate loans by keeping the first submission, fill missing codes and drop unused columns."""
    return earliest_per_key(
        records.drop(*UNUSED_COLUMNS), LOAN_DEDUP_KEY, ["line_no"]
    ).fillna(UNKNOWN_CODES)


def ingest_export(
    spark: SparkSession, export_folder: str, table_folder: str, splittable: bool = False
) -> DataFrame:
    """Overwrite the loan table with the cleaned export and return it."""
    with gb2312_enabled(spark):
        return overwrite_table(
            clean_loans(read_export(spark, export_folder, splittable)), table_folder
        )
