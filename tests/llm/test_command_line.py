"""Tests for the corpus job CLI. All addresses are fictitious."""

from __future__ import annotations

import pytest

from dropvault.llm.__main__ import main
from dropvault.llm.url_filter import create_rule_table
from dropvault.session import create_small_df
from tests.llm.samples import to_multiset, documents, pages, generate_text


def test_runs_job_from_command_line(spark, corpus, corpus_texts, tmp_path):
    main(["round-trip", "--corpus", corpus, "--output", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(corpus_texts)


def test_passes_custom_rules_and_redirect_log_to_job(spark, tmp_path):
    pages(
        spark, [(1, "http://a.test/", None), (2, "http://b.net/", None)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    create_rule_table(spark, [("block", "spam.test", "/")]).write.parquet(
        f"{tmp_path}/rules"
    )
    redirects_df = create_small_df(
        spark,
        [("http://a.test/", "http://spam.test/x")],
        {"source": "string", "target": "string"},
    )
    redirects_df.write.parquet(f"{tmp_path}/redirects")
    parameters = [f"--set={name}={tmp_path}/{name}" for name in ("rules", "redirects")]
    main(
        [
            "url-verdicts",
            "--corpus",
            str(tmp_path),
            "--output",
            f"{tmp_path}/report",
            *parameters,
        ]
    )
    assert sorted(
        to_multiset(spark.read.parquet(f"{tmp_path}/report"), "page_id", "verdict")
    ) == [(1, "block"), (2, "allow")]


def test_cleaned_output_can_be_used_as_next_job_input(spark, tmp_path):
    passage = generate_text(1, 50)
    documents(spark, [(1, passage), (2, f"{passage} jo@mail.example")]).write.parquet(
        f"{tmp_path}/0/documents.parquet"
    )
    for step, job in enumerate(["without-repeated-passages", "without-personal-data"]):
        main(
            [
                job,
                "--corpus",
                f"{tmp_path}/{step}",
                "--output",
                f"{tmp_path}/{step + 1}/documents.parquet",
            ]
        )
    assert sorted(
        to_multiset(spark.read.parquet(f"{tmp_path}/2/documents.parquet"))
    ) == [(1, passage), (2, "[EMAIL]")]


@pytest.mark.parametrize("parameter", ["folder=elsewhere", "cache"])
def test_rejects_unknown_or_incomplete_parameter(parameter):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "token-counts",
                "--corpus",
                "corpus",
                "--output",
                "counts",
                "--set",
                parameter,
            ]
        )
