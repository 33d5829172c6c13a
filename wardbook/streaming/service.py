"""Run a streaming job against a live inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.tables import Source, open_source
from wardbook.streaming import payments, wards

_STANDALONE_BUILDERS = (
    payments.finance_kpis,
    payments.appointment_settlement,
    wards.daily_visits,
)
_DEPARTMENT_DEPENDENT_BUILDERS = (payments.payment_ingest, wards.emergency_load)
STREAM_BUILDERS = {
    builder.__name__: builder
    for builder in (*_STANDALONE_BUILDERS, *_DEPARTMENT_DEPENDENT_BUILDERS)
}


def follow(
    spark: SparkSession,
    stream: str,
    inbox: str,
    target: str,
    source: Source | None = None,
    once: bool = False,
    every: str = "1 minute",
) -> DataFrame:
    """Run the named streaming job from its checkpoints until it is stopped.

    With `once`, process the available data and then stop. `source` must contain the departments
    table for `payment_ingest` and `emergency_load`.
    """
    if stream not in STREAM_BUILDERS:
        raise ValueError(f"stream must be one of {', '.join(STREAM_BUILDERS)}")
    builder, lookup_dfs = STREAM_BUILDERS[stream], []
    if builder in _DEPARTMENT_DEPENDENT_BUILDERS:
        if source is None:
            raise ValueError(f"{stream} needs a source that holds the departments")
        lookup_dfs.append(open_source(spark, source)["departments"])
    job = builder(spark, inbox, target, *lookup_dfs)
    if once:
        job.catch_up()
    else:
        job.run(processingTime=every)
    return job.result()
