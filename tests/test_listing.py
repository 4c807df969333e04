"""Landing folders with many subfolders are listed by a few tasks."""

from waypoint.streaming.layers import LISTING_TASKS, landed_lines


def test_listing_takes_a_few_tasks_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for n in range(LISTING_TASKS * cores + 50):
        (tmp_path / f"truck-{n}").mkdir()
        (tmp_path / f"truck-{n}" / "pings.json").write_text("{}\n")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        landed_lines(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= LISTING_TASKS * cores
