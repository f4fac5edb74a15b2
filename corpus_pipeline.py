"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage is a function of `(spark, docs, sf_dir)` and consumes the previous stage's full output.
All stages except the last preserve their input columns, regardless of name. Empty input produces
empty output.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER [--work-dir FOLDER]
"""

from __future__ import annotations

import hashlib
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import __version__
from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.documents import load_or_materialize, materialize_with_cleanup
from panelcast.llm.language import filter_by_language, train_language_model
from panelcast.llm.mixing import mix_documents
from panelcast.llm.recipe import TRAINING_MIXTURE, with_domain
from panelcast.llm.secret_scan import (
    generate_training_samples,
    redact_secrets,
    train_secret_model,
)
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.operators.balance import repartition_small_input
from panelcast.session import build_session
from panelcast.sources.datasets import read_table, table_path
from panelcast.sources.files import exists, fingerprint_files
from panelcast.sources.stages import Reporter, log_stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the detected language and drop documents where detection fails.

    The model is trained on rows that already have a `lang`. Null texts and texts without letters
    are dropped. If no row has a `lang`, all rows are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest ID."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` (null for null text). No rows are dropped."""
    redacted = redact_secrets(docs, train_secret_model(generate_training_samples(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch it is sampled in, excluding documents with no words."""
    return mix_documents(with_domain(docs), TRAINING_MIXTURE)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is materialized in the shared folder and deleted once the next is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark,
            lambda: stage(
                spark, repartition_small_input(run_stages(num_stages - 1)), sf_dir
            ),
        )

    return run_stages(len(STAGES))


def run_resumable(
    spark: SparkSession, sf_dir: str, work_dir: str, report: Reporter = log_stage
) -> DataFrame:
    """Like `run`, but checkpoint each cleaning stage under `work_dir` and report its row count.

    A rerun on the same input files resumes after the last completed stage. The mixture is always
    resampled, so new weights can be tried without repeating the cleaning stages. Changed input
    files get a new subfolder; old subfolders must be deleted manually.
    """
    fingerprints = [
        fingerprint_files(spark, table_path(sf_dir, name))
        for name in ("documents", "benchmark")
    ]
    version = hashlib.sha256(repr((__version__, fingerprints)).encode()).hexdigest()[
        :16
    ]
    *cleaning_stages, (_, mix_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    report("documents", docs.count())
    for name, stage in cleaning_stages:
        build = partial(stage, spark, repartition_small_input(docs), sf_dir)
        docs = load_or_materialize(spark, f"{work_dir}/{version}/{name}", build)
        report(name, docs.count())
    return mix_stage(spark, repartition_small_input(docs), sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into a training mixture.")
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    parser.add_argument(
        "--work-dir", help="shared folder that keeps finished stages for a rerun"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if args.work_dir:
        mixture = run_resumable(spark, args.input, args.work_dir, report=print)
    else:
        mixture = run(spark, args.input)
    mixture.write.parquet(args.output)


if __name__ == "__main__":
    main()
