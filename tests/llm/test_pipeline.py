"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

from pyspark.sql.functions import col

import corpus_pipeline
from dropvault.llm.frames import materialize
from dropvault.llm.queries import read_table
from dropvault.session import get_checkpoint_dir
from dropvault.storage import Folder
from tests.llm import brute_force
from tests.llm.samples import documents, apply_random_edits, add_conflicting_columns


def test_each_stage_keeps_expected_documents(spark, corpus, corpus_texts):
    clean_texts = [
        text
        for _, text in corpus_texts
        if text.count(",") > 20 and len(set(text.split())) > 300
    ]
    long_text = " ".join(
        word[::-1].strip(".,") + "." * word.endswith(".")
        for text in clean_texts[:60]
        for word in text.lower().split()
    )
    edge_case_rows = [
        (5000, None),
        (5001, ""),
        (None, long_text),
        (5002, clean_texts[0]),
        (5002, clean_texts[0]),
        (5003, apply_random_edits(clean_texts[1], 1, 2)),
    ]
    docs_df = add_conflicting_columns(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    ).union(documents(spark, edge_case_rows))
    items = [tuple(row) for row in read_table(spark, corpus, "benchmark").collect()]

    stage_outputs, schema = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        assert docs_df.dtypes == schema
        stage_outputs.append([(row.doc_id, row.text) for row in docs_df.collect()])
    high_quality_ids, exact_dedup_ids, near_dedup_ids, uncontaminated_ids = (
        [doc_id for doc_id, _ in rows] for rows in stage_outputs
    )

    assert 0.8 * len(corpus_texts) < len(high_quality_ids) < 0.95 * len(
        corpus_texts
    ) and not {5000, 5001} & set(high_quality_ids)
    assert (
        high_quality_ids.count(5002) == 2
        and exact_dedup_ids.count(5002) == 1
        and None in exact_dedup_ids
    )
    assert set(exact_dedup_ids) == {
        row[0] for row in brute_force.exact_duplicates(stage_outputs[0]) if row[3]
    }
    assert set(near_dedup_ids) == {
        row[2] for row in brute_force.compute_similarity_groups(stage_outputs[1], 5, 80)
    }
    assert set(uncontaminated_ids) == {
        row[0]
        for row in brute_force.compute_contamination(stage_outputs[2], items)
        if not row[4]
    }
    assert (
        len(high_quality_ids)
        > len(exact_dedup_ids)
        > len(near_dedup_ids)
        > len(uncontaminated_ids)
    )
    assert corpus_pipeline.tokenize(spark, docs_df, corpus).where(
        col("n_tokens") > 0
    ).count() == len(uncontaminated_ids)


def test_empty_input_returns_no_rows_and_large_temp_tables_are_cleaned_up(
    spark, corpus, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    tables_before = checkpoint_dir.names("{snapshot,screened,index}-*")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert checkpoint_dir.names("{snapshot,screened,index}-*") == tables_before
    assert result_df.collect() == [] and result_df.columns[-2:] == [
        "n_tokens",
        "token_ids",
    ]
