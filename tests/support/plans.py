"""Helpers for inspecting physical plans and stage metrics."""

import io
import re
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return the final adaptive query execution (AQE) plan."""
    df.toArrow()
    return get_explain_output(df).split("== Initial Plan ==")[0]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a query and return the row count of each shuffle stage."""
    df.toArrow()
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_explain_output(df, "formatted")
    )
    return [int(float(count)) for count in row_counts]


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Call ``action`` and sum a metric, such as ``inputRecords``, across the stages it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return sum(getattr(stage, metric)() for stage in stages)
