"""Run jobs with settings that simulate large inputs and measure task skew from Spark's event log.

Event logging is configured at session startup, so this runs in a separate process:
``python -m tests.task_sizes DATA_DIR SCRATCH_DIR JOB...`` prints, as JSON, the shuffle records read
per task for each stage of each job. If SCRATCH_DIR contains a ``warehouse``, the jobs load into it.
"""

import json
import subprocess
import sys
from collections import defaultdict
from functools import partial
from pathlib import Path

from debitwatch.plans.catalog import JOBS
from debitwatch.session import build_session, run_concurrently

LARGE_SCALE_CONF = {
    "spark.driver.memory": "8g",
    "spark.shuffle.compress": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.openCostInBytes": "1000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxPlanStringLength": "200",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def measure(data_dir, scratch_dir, *job_names):
    """Run this module in a subprocess and return its parsed JSON output."""
    command = [sys.executable, "-m", __name__, data_dir, scratch_dir, *job_names]
    return json.loads(
        subprocess.check_output(command, cwd=Path(__file__).parents[1], timeout=900)
    )


def main(data_dir, scratch_dir, *job_names):
    log_dir = Path(scratch_dir, "events")
    log_dir.mkdir(parents=True)
    dir_conf = {"spark.eventLog.dir": str(log_dir), "spark.checkpoint.dir": scratch_dir}
    spark = build_session("local[8]", LARGE_SCALE_CONF | dir_conf)
    spark.sparkContext.setLogLevel("ERROR")
    warehouse_args = [str(path) for path in Path(scratch_dir).glob("warehouse")]

    def run_job(name):
        spark.sparkContext.setLocalProperty("job_name", name)
        JOBS[name](spark, data_dir, *warehouse_args).write.format("noop").mode(
            "overwrite"
        ).save()

    run_concurrently(spark, (partial(run_job, name) for name in job_names))
    spark.stop()

    job_by_stage = {}
    task_sizes = defaultdict(lambda: defaultdict(list))
    with next(log_dir.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "job_name"
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                task_sizes[job_by_stage[event["Stage ID"]]][event["Stage ID"]].append(
                    records_read
                )
    print(
        json.dumps({name: list(stages.values()) for name, stages in task_sizes.items()})
    )


if __name__ == "__main__":
    main(*sys.argv[1:])
