"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_df
from tests.llm.samples import make_corpus, generate_text


@pytest.mark.parametrize("plan", ["spark", "beyond_broadcast"])
def test_applies_every_stage_and_preserves_clean_documents(
    spark, request, tmp_path, plan
):
    request.getfixturevalue(plan)
    benchmark_text = generate_text(500, 30)
    clean_rows = {
        n: (n, generate_text(n, 40, lang), lang, "src0")
        for n, lang in enumerate(["en", "de"] * 20)
    }
    injected_rows = [
        (100, "12 34 ?!", "en", "src1"),
        (101, clean_rows[0][1].upper(), "en", "src1"),
        (102, f"{generate_text(102, 5)} {benchmark_text}", "en", "src1"),
        # Fake password, for testing only.
        (103, f"{generate_text(103, 9, 'de')} password=hunter22", None, "src1"),
    ]
    docs = make_corpus(spark, [*clean_rows.values(), *injected_rows])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "item_id long, text string", [(0, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1

    redacted_text = f"{generate_text(103, 9, 'de')} [REDACTED]"
    # The injected documents have their own domain, so any that pass the filters are sampled twice.
    retained_rows = [row for row in mixed_rows if row.doc_id >= 100]
    assert sorted((*row[:5], row.epoch) for row in retained_rows) == [
        (103, redacted_text, "de", "src1", len(redacted_text), epoch)
        for epoch in (0, 1)
    ]
    assert all(
        row[:4] == clean_rows[row.doc_id] for row in mixed_rows if row.doc_id < 100
    )
    assert sum(row.used_tokens for row in mixed_rows) == 0.8 * (40 * 40 + 10)


def test_failed_run_resumes_and_new_input_reruns_all_stages(
    spark, tmp_path, monkeypatch, capsys
):
    called_stages, failing_stages = [], {"second"}

    def make_stage(name, dropped_id):
        def apply(spark, docs, sf_dir):
            called_stages.append(name)
            check_passes = F.assert_true(
                F.lit(name not in failing_stages) | (F.col("doc_id") < 3)
            ).isNull()
            return docs.filter(check_passes & (F.col("doc_id") != dropped_id))

        return name, apply

    def run_pipeline(output):
        called_stages.clear()
        corpus_pipeline.main(
            [str(tmp_path), f"{tmp_path}/{output}", f"--work-dir={tmp_path}/work"]
        )
        return sorted(
            row.doc_id for row in spark.read.parquet(f"{tmp_path}/{output}").collect()
        )

    stages = [make_stage("first", 0), make_stage("second", 1), make_stage("mix", 2)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    make_corpus(spark, list("abcde")).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_pipeline("stopped")

    failing_stages.clear()
    capsys.readouterr()
    assert (run_pipeline("resumed"), called_stages) == ([3, 4], ["second", "mix"])
    assert capsys.readouterr().out.splitlines() == [
        "documents 5",
        "first 4",
        "second 3",
    ]
    assert (run_pipeline("mixed_again"), called_stages) == ([3, 4], ["mix"])
    with pytest.raises(SystemExit):
        run_pipeline("resumed")

    existing_markers = set((tmp_path / "work").rglob("_SUCCESS"))
    make_corpus(spark, [(9, "f")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (run_pipeline("grown"), called_stages) == (
        [3, 4, 9],
        ["first", "second", "mix"],
    )
    assert existing_markers < set((tmp_path / "work").rglob("_SUCCESS"))
