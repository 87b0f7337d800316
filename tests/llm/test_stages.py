"""Tests for resuming a pipeline after its last completed stage."""

from __future__ import annotations

import pytest

from dropvault.llm.stages import INPUT_TABLES, run_stages
from tests.llm.samples import to_multiset, documents


def test_resumes_after_last_completed_stage_unless_inputs_or_stages_change(
    spark, tmp_path
):
    corpus_dir = str(tmp_path / "corpus")
    output_dir = str(tmp_path / "output")
    calls = []
    for table in INPUT_TABLES:
        documents(spark, [(n, "text") for n in range(10)]).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )

    def make_filter_stage(name: str, condition: str):
        def apply_filter(_, docs_df, __):
            calls.append(name)
            return docs_df.where(condition)

        return name, apply_filter

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    large_stage = make_filter_stage("large", "doc_id > 5")
    failing_stage = make_filter_stage(
        "large", "if(doc_id < 8, true, raise_error('stopped half way'))"
    )
    with pytest.raises(Exception, match="stopped half way"):
        run_stages(spark, [even_stage, failing_stage], corpus_dir, output_dir)
    completed = run_stages(spark, [even_stage, large_stage], corpus_dir, output_dir)
    assert (
        run_stages(spark, [even_stage, large_stage], corpus_dir, output_dir)
        == completed
    )
    assert calls == ["even", "large", "large"]
    assert [(entry.stage, entry.rows) for entry in completed] == [
        ("even", 5),
        ("large", 2),
    ]
    assert sorted(
        to_multiset(spark.read.parquet(f"{output_dir}/{completed[-1].table}"), "doc_id")
    ) == [(6,), (8,)]

    with pytest.raises(ValueError, match="other inputs or stages"):
        run_stages(spark, [large_stage, even_stage], corpus_dir, output_dir)
    documents(spark, [(10, "late")]).write.mode("append").parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    with pytest.raises(ValueError, match="other inputs or stages"):
        run_stages(spark, [even_stage, large_stage], corpus_dir, output_dir)
