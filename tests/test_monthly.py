"""End-to-end CLI tests on two months of sample data, from CSV files to the star schema."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from dropvault.cli import main
from tests.building import write_drop
from tests.comparing import rows

CHANGED_KEYS = (3, 9, 16)


def month(second: bool) -> dict[str, list[dict]]:
    """Build one month of source records for each entity.

    The second month adds two customers, a nation and 110 orders. It changes the balances of
    ``CHANGED_KEYS`` and only reformats the others.
    """

    def get_balance(key: int) -> str:
        return "310.50" if not second else "99" if key in CHANGED_KEYS else "310.5"

    order_keys, order_date = (
        (range(100, 210), date(2026, 1, 5))
        if second
        else (range(100), date(2025, 12, 6))
    )
    line_defaults = {
        "l_partkey": 1,
        "l_suppkey": 1,
        "l_linenumber": 1,
        "l_extendedprice": 10,
        "l_discount": "0.1",
    }
    return {
        "region": [{"r_regionkey": 0, "r_name": "West"}],
        "nation": [
            {"n_nationkey": key, "n_name": f"Nation {key}", "n_regionkey": 0}
            for key in range(10 + second)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_address": "1 Quay, Port",
                "c_nationkey": key % 2,
                "c_acctbal": get_balance(key),
            }
            for key in range(22 if second else 20)
        ],
        "supplier": [{"s_suppkey": 1, "s_nationkey": 0}],
        "part": [{"p_partkey": 1}],
        "partsupp": [{"ps_partkey": 1, "ps_suppkey": 1}],
        "orders": [
            {"o_orderkey": key, "o_custkey": key % 20, "o_orderdate": order_date}
            for key in order_keys
        ],
        "lineitem": [{"l_orderkey": key, **line_defaults} for key in order_keys],
    }


@pytest.fixture
def drops(tmp_path) -> str:
    write_drop(tmp_path / "202512_in", month(second=False))
    write_drop(tmp_path / "202601_in", month(second=True))
    return f"{tmp_path}/{{load_id}}_in"


def test_quarantining_an_orphan_publishes_the_remaining_rows(warehouse, drops):
    orders = month(second=False)["orders"]
    write_drop(
        Path(drops.format(load_id="202512")),
        {"orders": [orders[0] | {"o_custkey": 77}, *orders[1:]]},
    )
    options = ["--warehouse", str(warehouse.root), "--load-id", "202512"]
    assert (
        main(["ingest", *options, "--drops", drops]),
        main(["admit", *options]),
    ) == (0, 0)
    assert warehouse.mart("fct_order_line").read().count() == 99


def test_invalid_model_config_fails_before_writing(warehouse, drops, tmp_path):
    (tmp_path / "shop.toml").write_text('name = "shop"')
    options = [
        "--warehouse",
        str(warehouse.root),
        "--drops",
        drops,
        "--load-id",
        "202512",
        "--model",
        str(tmp_path),
    ]
    assert (main(["validate"]), main(["ingest", *options])) == (0, 1)
    assert warehouse.stored_tables() == {}


def test_archive_job_runs_by_name_with_parameters(spark, awkward_archive, tmp_path):
    output_path = str(tmp_path / "staged")
    options = [
        "--archive",
        awkward_archive,
        "--set",
        "load_id=202510",
        "--output",
        output_path,
    ]
    assert main(["job", "stage_customer", *options]) == 0
    assert set(rows(spark.read.parquet(output_path), "effective_from")) == {
        (date(2025, 10, 1),)
    }
