"""Streaming jobs that score incoming examinations and evaluate the models against diagnoses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.models.predictions import predict
from panelcast.operators.models.scoring import Scorer, predicted_class
from panelcast.operators.models.settings import ModelSpec
from panelcast.sources import files
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import PartitionedTable
from panelcast.streaming.base import StreamJob

# A diagnosis labels the examinations that precede it by at most this interval.
FOLLOW_UP_WINDOW = timedelta(days=30)

COUNT_COLUMNS = ("num_rows", "n_positive", "n_errors")


class ScoringStream(StreamJob):
    """Score each incoming examination, writing one table partition per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        models: DataFrame,
        spec: ModelSpec,
        job_id: str,
    ):
        super().__init__(spark, inbox, folder)
        self._scorer = Scorer(models, spec.features)
        self._spec = spec
        self._job_id = job_id
        schema = (
            "job_id string, patient_id bigint, has_diabetes int, json_report string, "
            "batch_no bigint"
        )
        self._predictions = PartitionedTable(
            spark, f"{folder}/predictions", schema, "batch_no"
        )

    def read(self) -> DataFrame:
        return self._predictions.read().drop("batch_no")

    def _stream(self) -> DataFrame:
        return self._arrivals("patient_features")

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        scored_df = predict(batch_df, self._scorer, self._spec, self._job_id)
        self._predictions.replace(
            scored_df.withColumn("batch_no", F.lit(batch_no)), [batch_no]
        )


class EvaluationStream(StreamJob):
    """Count errors per model partition and month by joining examinations to follow-up diagnoses.

    Either side may arrive first and arbitrarily late, so no row can ever be evicted. A
    stream-stream join would keep every row in the state store. Instead, each micro-batch is written
    to a table partitioned by 30-day period and joined only with the same and adjacent periods.
    Each examination is scored once, on arrival. Duplicate events are pre-aggregated into counts,
    which are multiplied after the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        models: DataFrame,
        spec: ModelSpec,
    ):
        super().__init__(spark, inbox, folder)
        self._scorer = Scorer(models, spec.features)
        self._spec = spec
        schema = (
            "partition_id string, diagnosis_month date, num_rows bigint, n_positive bigint, "
            "n_errors bigint, batch_no bigint"
        )
        self._events = f"{folder}/events"
        self._counts = PartitionedTable(
            spark, f"{folder}/error_counts", schema, "batch_no"
        )

    def read(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy("partition_id", "diagnosis_month")
            .agg(*_totals())
            .withColumn("mae", F.col("n_errors") / F.col("num_rows"))
        )

    def _stream(self) -> DataFrame:
        labels_df = self._arrivals("patient_diagnoses").filter(self._spec.is_labelled())
        return self._arrivals("patient_features").unionByName(
            labels_df, allowMissingColumns=True
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        events_df = self._count_events(batch_df).withColumn(
            "batch_no", F.lit(batch_no).cast("bigint")
        )
        staged = materialize(events_df, periods=F.collect_set("period"))
        new_df = staged.rows
        writer = new_df.hint("rebalance", "period").write.partitionBy(
            "period", "batch_no"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._events, mode="overwrite"
        )

        periods = {
            period + offset
            for period in staged.measures["periods"]
            for offset in (-1, 0, 1)
        }
        paths = [f"{self._events}/period={period}" for period in sorted(periods)]
        existing_paths = [
            files.literal(path) for path in paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return
        stored_df = (
            self.spark.read.schema(new_df.schema)
            .option("basePath", self._events)
            .parquet(*existing_paths)
        )
        prior_df = stored_df.filter(F.col("batch_no") < batch_no)
        # Count each pair once, in the micro-batch in which its second row arrived.
        pairs_df = _count_follow_ups(new_df, prior_df.unionByName(new_df)).union(
            _count_follow_ups(prior_df, new_df)
        )
        totals_df = pairs_df.groupBy("partition_id", "diagnosis_month").agg(*_totals())
        self._counts.replace(
            totals_df.withColumn("batch_no", F.lit(batch_no)), [batch_no]
        )

    def _count_events(self, batch_df: DataFrame) -> DataFrame:
        """Count rows and positives per patient and time. Diagnoses have a null `partition_id`."""
        exams_df = self._spec.partitioned(batch_df.filter(F.isnotnull("recorded_at")))
        scored_df = self._scorer.add_margin(
            exams_df, ["patient_id", "recorded_at", "partition_id"]
        )
        predictions_df = scored_df.select(
            "patient_id", "recorded_at", "partition_id", predicted_class()
        )
        labels_df = batch_df.select(
            "patient_id", "diagnosed_at", F.lit(None), self._spec.label
        )
        return (
            predictions_df.union(labels_df)
            .toDF("patient_id", "time", "partition_id", "class")
            .dropna(subset=["time", "class"])
            .groupBy("patient_id", "time", "partition_id")
            .agg(F.count("*").alias("rows"), F.sum("class").alias("positives"))
            .withColumn(
                "period",
                F.floor(F.unix_date(F.to_date("time")) / FOLLOW_UP_WINDOW.days),
            )
        )


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _count_follow_ups(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join examinations in `left_df` to follow-up diagnoses in `right_df` and count the pairs."""
    time = F.col("time")
    period = F.col("period")
    is_diagnosis = F.isnull("partition_id")
    labels_df = right_df.filter(is_diagnosis).select(
        "patient_id", period, time, "rows", "positives"
    )
    labels_df = labels_df.toDF(
        "patient_id", "period", "diagnosed_at", "labels", "positive_labels"
    )
    n_exams = F.col("rows")
    predicted_pos = F.col("positives")
    actual_pos = F.col("positive_labels")
    n_errors = (
        predicted_pos * (F.col("labels") - actual_pos)
        + (n_exams - predicted_pos) * actual_pos
    )
    return (
        left_df.filter(~is_diagnosis)
        .withColumn("period", F.explode(F.array(period, period + 1)))
        .join(labels_df, ["patient_id", "period"])
        .filter(F.col("diagnosed_at").between(time, time + FOLLOW_UP_WINDOW))
        .select(
            "partition_id",
            F.trunc(F.to_date("diagnosed_at"), "month").alias("diagnosis_month"),
            (n_exams * F.col("labels")).alias("num_rows"),
            (n_exams * actual_pos).alias("n_positive"),
            n_errors.alias("n_errors"),
        )
    )
