"""Daily time series operators. With one row per key and day, each series is small enough for a single task."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def with_ema(
    df: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
    span: int,
    output_col: str = "ema",
) -> DataFrame:
    """Add the exponential moving average of ``value_col`` over each key's full history, with alpha = 2 / (span + 1).

    No window expression for the recurrence stays accurate on long series, so it is computed with ``applyInArrow``.
    """

    def append_ema(series: pa.Table) -> pa.Table:
        series = series.sort_by(date_col)
        ema = series[value_col].to_pandas().ewm(span=span, adjust=False).mean()
        return series.append_column(output_col, pa.array(ema))

    return df.groupBy(key_col).applyInArrow(
        append_ema, StructType([*df.schema, StructField(output_col, DoubleType())])
    )
