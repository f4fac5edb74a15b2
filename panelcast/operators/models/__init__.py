"""One scaler and boosted-tree classifier per data partition: training, scoring and monitoring."""
