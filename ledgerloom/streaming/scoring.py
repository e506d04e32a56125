"""Score account records as they arrive."""

from pyspark.sql import DataFrame

from ledgerloom.plans.scorecard.card import Scorecard
from ledgerloom.streaming.runner import StreamRun


def score_accounts(run: StreamRun, scorecard_path: str) -> DataFrame:
    """Append each record to ``scores`` with its score from the saved scorecard, or the reason it was not scored.

    Scoring is stateless, so the output is written with Spark's built-in exactly-once file sink.
    """
    scored = Scorecard.load(run.spark, scorecard_path).triage(
        run.read("behaviour_accounts")
    )
    path = f"{run.output}/scores"
    run.process(scores=scored.writeStream.format("parquet").option("path", path))
    return run.spark.read.schema(scored.schema).parquet(path)
