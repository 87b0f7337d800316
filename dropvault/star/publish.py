"""Publish the star schema from the stored vault."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from dropvault.functions.calendar import timestamp_ntz_literal
from dropvault.operators.joins import prefilter_by_keys, union_with_label
from dropvault.operators.sieves import KeyFilter, split_by_key_filters
from dropvault.session import run_concurrently
from dropvault.sources.warehouse import Warehouse
from dropvault.star.dimensions import (
    Tables,
    build_calendar,
    extract_dates,
    dim_customer,
    dim_date,
    dim_part,
    dim_supplier,
)
from dropvault.star.fact import (
    FACT,
    FACT_INPUTS,
    LINE_AND_ORDER_COLUMNS,
    fact_as_loaded,
    fct_order_line,
)

log = logging.getLogger(__name__)


class StarTable(NamedTuple):
    """A star table's full-build function and its input vault tables."""

    build: Callable[[Tables], DataFrame]
    inputs: tuple[str, ...]


_GEOGRAPHY_INPUTS = ("sat_nation", "lnk_nation_region", "sat_region")

STAR = {
    FACT: StarTable(fct_order_line, ("lnk_lineitem", *FACT_INPUTS)),
    "dim_customer": StarTable(
        dim_customer,
        ("hub_customer", "sat_customer", "lnk_customer_nation", *_GEOGRAPHY_INPUTS),
    ),
    "dim_supplier": StarTable(
        dim_supplier,
        ("hub_supplier", "sat_supplier", "lnk_supplier_nation", *_GEOGRAPHY_INPUTS),
    ),
    "dim_part": StarTable(dim_part, ("hub_part", "sat_part")),
    "dim_date": StarTable(dim_date, ("sat_order", "sat_lineitem")),
}


def get_input_tables(tables: Iterable[str]) -> list[str]:
    """Return the names of the vault tables that the given star tables depend on."""
    return sorted({name for table in tables for name in STAR[table].inputs})


def publish_star(
    warehouse: Warehouse, tables: Iterable[str] = STAR, full_refresh: bool = False
) -> None:
    """Load the fact table and date dimension incrementally and rebuild the rest; ``full_refresh`` rebuilds all."""

    def publish_table(name: str) -> None:
        if name == FACT and not full_refresh:
            append_to_fact(warehouse)
        elif name == "dim_date":
            _extend_calendar(warehouse, full_refresh)
        else:
            rebuild(warehouse, name, warehouse.read_vault(STAR[name].inputs))
        log.info("%s published", name)

    run_concurrently(warehouse.spark, publish_table, tables)


def rebuild(warehouse: Warehouse, name: str, vault: Tables) -> DataFrame:
    """Overwrite a star table with a full build from the given vault tables and return the stored result."""
    warehouse.mart(name).replace(STAR[name].build(vault))
    return warehouse.mart(name).read()


def rebuild_fact(warehouse: Warehouse) -> DataFrame:
    """Rebuild only the fact table from the stored vault so existing rows reflect late-arriving and corrected orders.

    Returns a diff of the line and order columns, with ``rows_before`` and ``rows_after`` counts for each changed
    combination of values. The vault is not modified, and the next month can be appended as usual.
    """
    before_df = warehouse.mart(FACT).read() if warehouse.mart(FACT).exists() else None
    after_df = rebuild(warehouse, FACT, warehouse.read_vault(STAR[FACT].inputs))
    combined_df = union_with_label(
        "state",
        {
            "before": after_df.limit(0) if before_df is None else before_df,
            "after": after_df,
        },
    )
    counts = [
        count_if(col("state") == state).alias(f"rows_{state}")
        for state in ("before", "after")
    ]
    changed_df = split_by_key_filters(
        combined_df, KeyFilter.of(_find_changed_orders(combined_df), col("co_order"))
    ).caught
    return (
        changed_df.groupBy(*LINE_AND_ORDER_COLUMNS)
        .agg(*counts)
        .where("rows_before != rows_after")
    )


def append_to_fact(warehouse: Warehouse) -> None:
    """Append line versions landed after the fact table's high-water mark. Existing rows are never updated."""
    fact_table = warehouse.mart(FACT)
    vault = warehouse.read_vault(FACT_INPUTS)
    high_water_mark = (
        fact_table.read().agg(F.max("load_dts")).first()[0]
        if fact_table.exists()
        else None
    )
    if high_water_mark:
        # Use a literal so the predicate is pushed down to the Parquet scan, which skips files from earlier loads.
        is_new = col("load_dts") > timestamp_ntz_literal(high_water_mark)
        new_lines = vault.pop("sat_lineitem").where(is_new)

        def prefilter_orders(df: DataFrame) -> DataFrame:
            return df.where(is_new).union(
                prefilter_by_keys(
                    df.where(~is_new), "o_orderkey", new_lines.select("l_orderkey")
                )
            )

        vault = dict(
            zip(
                vault,
                run_concurrently(warehouse.spark, prefilter_orders, vault.values()),
            ),
            sat_lineitem=new_lines,
        )
    fact_table.append(fact_as_loaded(vault))


def _find_changed_orders(combined_df: DataFrame) -> DataFrame:
    """Return each ``co_order``, including null, whose sum of 64-bit row hashes differs before and after."""
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*LINE_AND_ORDER_COLUMNS, *map(isnull, LINE_AND_ORDER_COLUMNS))
    sign = when(col("state") == "after", 1).otherwise(-1)
    # Sum the high and low 32 bits separately to avoid overflow.
    high = F.sum(sign * shiftright(row_hash, 32))
    low = F.sum(sign * shiftright(shiftleft(row_hash, 32), 32))
    return (
        combined_df.groupBy("co_order")
        .agg(high.alias("high"), low.alias("low"))
        .where("high != 0 OR low != 0")
    )


def _extend_calendar(warehouse: Warehouse, full_refresh: bool) -> None:
    """Add dates from the satellites' new parts to the date dimension."""
    calendar = warehouse.mart("dim_date")
    with warehouse.vault_news(
        "dim_date", STAR["dim_date"].inputs, full_refresh
    ) as increment:
        dates = extract_dates(increment.rows)
        calendar.replace(
            build_calendar(
                dates.union(calendar.read().select("dt_full_date"))
                if increment.continues
                else dates
            )
        )
