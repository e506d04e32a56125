"""Registry of queries by name. A query is a public function in a ``queries`` module that takes ``(spark, folder)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.backtest import queries as backtest
from ledgerloom.plans.chat import queries as chat
from ledgerloom.plans.loans import queries as loans
from ledgerloom.plans.scorecard import queries as scorecard
from ledgerloom.plans.statements import queries as statements
from ledgerloom.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (statements, backtest, loans, scorecard, chat, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
