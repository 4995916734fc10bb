"""Test helpers for checking a Spark job's I/O, shuffles, broadcasts and memory usage."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from curbrate.session import session_settings


def corrupt_files(directory: Path, pattern: str) -> None:
    """Corrupt the files matching `pattern` so that any job that reads one fails."""
    paths = list(directory.glob(pattern))
    assert paths
    for path in paths:
        path.write_text("made-up damage that would fail any read of this file")


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by `action` with automatic broadcast joins disabled."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_written_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that `action` writes to files, including intermediate tables."""
    return sum(stage.outputRecords() for stage in _run_and_get_stages(spark, action))


def measure_peak_task_memory(
    spark: SparkSession, action: Callable[[], object]
) -> float:
    """Return the highest mean peak execution memory per task, in bytes, of any stage of `action`."""
    stages = _run_and_get_stages(spark, action)
    return max(
        stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages
    )


def measure_peak_task_rows(spark: SparkSession, action: Callable[[], object]) -> float:
    """Return the highest mean rows read per task of any stage of `action` using execution memory."""
    stages = [
        stage
        for stage in _run_and_get_stages(spark, action)
        if stage.peakExecutionMemory()
    ]
    return max(
        (s.inputRecords() + s.shuffleReadRecords()) / s.numTasks() for s in stages
    )


def count_broadcasts(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the broadcast exchanges in `action`, each of which collects a table on the driver."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId() + 1

    first_id = get_next_execution_id()
    action()
    execution_ids = [
        n
        for n in range(first_id, get_next_execution_id())
        if status_store.execution(n).isDefined()
    ]
    plans = [status_store.planGraph(n).allNodes() for n in execution_ids]
    return [p.apply(i).name() for p in plans for i in range(p.size())].count(
        "BroadcastExchange"
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [context.statusStore().lastStageAttempt(n) for n in tracked_stage_ids]
