"""Tests for delivery file discovery and line numbering."""

from __future__ import annotations

import gzip

import pytest

from dropvault.session import create_small_df
from dropvault.sources.archive import CSV_LINE_COLUMNS
from dropvault.sources.csv_drops import DropFolder, MissingDeliveryError, RestoredDrops
from tests.building import MODEL
from tests.comparing import rows

PART = MODEL["part"]


@pytest.fixture(params=["in one split", "in many splits"], autouse=True)
def reading(request, configure):
    if request.param == "in many splits":
        configure(
            {
                "spark.sql.files.maxPartitionBytes": 500,
                "spark.sql.files.openCostInBytes": 1,
            }
        )


def test_lines_are_numbered_per_file_and_per_load(spark, tmp_path):
    folder = tmp_path / "in box+1" / "sales_202601_final"
    folder.mkdir(parents=True)
    file_names = ("part.csv", "part_1.csv", "part_2.csv.gz")
    lines_by_file = {
        name: [f"{name} {n}" * (n % 3) for n in range(200)] for name in file_names
    }
    (folder / "part.csv").write_bytes("\n".join(lines_by_file["part.csv"]).encode())
    (folder / "part_1.csv").write_bytes(
        "\r\n".join([*lines_by_file["part_1.csv"], ""]).encode()
    )
    (folder / "part_2.csv.gz").write_bytes(
        gzip.compress("\n".join(lines_by_file["part_2.csv.gz"]).encode())
    )
    (folder / "partsupp.csv").write_text("another entity")

    drops = DropFolder(spark, f"{folder.parent}/sales_{{load_id}}_final")
    expected = [
        (f"{folder.name}/{name}", n, line)
        for name in lines_by_file
        for n, line in enumerate(lines_by_file[name], start=1)
    ]
    assert drops.load_ids() == ["202601"]
    assert rows(
        drops.lines(PART, "202601"),
        "load_row",
        "load_id",
        "file_name",
        "line_no",
        "line",
    ) == [
        (load_row, "202601", *line) for load_row, line in enumerate(expected, start=1)
    ]


def test_missing_delivery_raises(spark, tmp_path):
    with pytest.raises(MissingDeliveryError):
        DropFolder(spark, tmp_path).lines(PART, "202601")


def test_restored_files_round_trip(spark, tmp_path):
    file_names = ["202601/part_000.csv", "_odd: 100% [x]+{y}*é.csv"]
    lines = [
        (name, n, "202601", "part", "x" * (n % 4))
        for name in file_names
        for n in range(1, 40)
    ]
    drops = RestoredDrops(spark, tmp_path).restore(
        create_small_df(spark, lines[::-1], CSV_LINE_COLUMNS), piece_lines=16
    )
    expected = [(name, n, line) for name, n, _, _, line in lines]
    assert rows(drops.lines(PART, "202601"), "file_name", "line_no", "line") == expected
