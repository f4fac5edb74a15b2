"""Size thresholds set through Spark config. They affect execution plans, never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's Spark session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum size at which a lookup table or set of models is broadcast. Larger ones are shuffled.
BROADCAST_BYTES = Limit("spark.panelcast.broadcastBytes", 64 << 20)
# In that shuffle, skewed keys with more rows than this are split across multiple tasks.
ROWS_PER_SHARD = Limit("spark.panelcast.rowsPerShard", 200_000)
# Maximum group size for single-task training. Above it, distributing is worth the extra passes.
TASK_GROUP_ROWS = Limit("spark.panelcast.taskGroupRows", 1_000_000)
# Budget for partial sums collected to the driver across all passes of a training run. A pass that
# exceeds its share aggregates them with a shuffle instead.
COLLECT_BYTES = Limit("spark.panelcast.collectBytes", 16 << 20)
# Compressed input size per task for tasks that group or sort. Rows with long, repetitive keys can
# be dozens of times larger in memory.
TASK_INPUT_BYTES = Limit("spark.panelcast.taskInputBytes", 8 << 20)
