"""Capture Spark metrics and query plans for the jobs run inside a `with` block."""

from contextlib import contextmanager


class ResourceUsage:
    def __init__(self, spark):
        self._context = spark.sparkContext
        self._engine = spark.sparkContext._jsc.sc()
        self._queries = spark._jsparkSession.sharedState().statusStore()
        self._as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        self.jobs = range(0)

    def job_count(self):
        self._engine.listenerBus().waitUntilEmpty()
        return self._engine.dagScheduler().numTotalJobs()

    def plans(self):
        """Return the physical plan of each executed query."""
        optional_ids = [
            self._engine.statusStore().jobWithAssociatedSql(job_id)._2()
            for job_id in self.jobs
        ]
        execution_ids = {
            optional_id.get() for optional_id in optional_ids if optional_id.isDefined()
        }
        return [
            self._queries.execution(execution_id).get().physicalPlanDescription()
            for execution_id in execution_ids
        ]

    def collected_bytes(self):
        """Return the total task result size, excluding a few kilobytes of metrics per task."""
        return sum(
            max(s.resultSize() - 5000 * s.numCompleteTasks(), 0) for s in self._stages()
        )

    def most_rows_read(self):
        """Return the maximum number of rows one task read from files for grouping or sorting."""
        store = self._engine.statusStore()
        return max(
            task.taskMetrics().get().inputMetrics().recordsRead()
            for stage in self._stages()
            if stage.inputRecords() and stage.peakExecutionMemory()
            for task in self._as_list(
                store.taskList(stage.stageId(), stage.attemptId(), 10_000)
            )
        )

    def most_shuffle_readers(self):
        """Return the maximum task count among stages that read shuffle data."""
        return max(
            stage.numTasks() for stage in self._stages() if stage.shuffleReadRecords()
        )

    def _stages(self):
        tracker = self._context.statusTracker()
        stage_ids = {
            stage_id
            for job_id in self.jobs
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
        return map(self._engine.statusStore().lastStageAttempt, tracked_stage_ids)


@contextmanager
def usage_of(spark):
    usage = ResourceUsage(spark)
    first_job_id = usage.job_count()
    yield usage
    usage.jobs = range(first_job_id, usage.job_count())
