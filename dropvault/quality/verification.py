"""Verification metrics to review before signing off a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
    zeroifnull,
)

from dropvault.functions.calendar import date_key
from dropvault.functions.measures import net_revenue, sum_or_zero
from dropvault.functions.text import all_not_null
from dropvault.model import Entity
from dropvault.operators.history import ARRIVAL_ORDER
from dropvault.operators.joins import lookup
from dropvault.operators.sieves import KeyFilter, split_by_key_filters
from dropvault.session import checkpoint_to_storage, create_small_df
from dropvault.star.dimensions import latest
from dropvault.vault.staging import versions

REPORT_INPUTS = (
    "hub_customer",
    "sat_customer",
    "hub_order",
    "hub_nation",
    "sat_nation",
)


def build_load_report(
    vault: Mapping[str, DataFrame], delivered_orders: DataFrame, load_id: str
) -> DataFrame:
    """Summarize the vault as of a load in one row: hub totals, new and changed customers, order overlap, latest nation.

    ``delivered_orders`` contains that load's orders, whose keys should all be new.
    """
    vault = {
        name: vault[name].where(col("load_id") <= load_id) for name in REPORT_INPUTS
    }
    is_new = col("load_id") == load_id

    customer_counts = vault["hub_customer"].agg(
        count("*").alias("customers"), count_if(is_new).alias("new_customers")
    )
    version_counts = (
        vault["sat_customer"]
        .groupBy("c_custkey")
        .agg(count("*").alias("versions"), count_if(is_new).alias("new_versions"))
        .agg(
            zeroifnull(F.sum("new_versions")).alias("new_customer_versions"),
            count_if(col("versions") > 1).alias("multi_version_customers"),
        )
    )
    delivered_keys = (
        delivered_orders.select("o_orderkey")
        .distinct()
        .withColumn("is_delivered", lit(True))
    )
    order_counts = (
        vault["hub_order"]
        .join(delivered_keys, "o_orderkey", "left")
        .agg(
            count("*").alias("orders"),
            count_if(col("is_delivered") & ~is_new).alias("overlapping_orders"),
        )
    )
    nation_counts = vault["hub_nation"].agg(count("*").alias("nations"))
    latest_nation = vault["sat_nation"].agg(
        max_by("n_nationkey", struct(*ARRIVAL_ORDER)).alias("newest_nation_key"),
        max_by("n_name", struct(*ARRIVAL_ORDER)).alias("newest_nation_name"),
    )
    return _combine_metrics(
        [customer_counts, version_counts, order_counts, nation_counts, latest_nation]
    )


def find_multi_version_keys(
    satellite: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return keys with more than one version, along with their first and last load timestamps."""
    timestamp_bounds = [
        F.min("load_dts").alias("first_load_dts"),
        F.max("load_dts").alias("last_load_dts"),
    ]
    return (
        satellite.groupBy(*key_columns)
        .agg(count("*").alias("versions"), *timestamp_bounds)
        .where(col("versions") > 1)
    )


def get_changed_key_history(
    hub: DataFrame, satellite: DataFrame, entity: Entity, load_id: str
) -> DataFrame:
    """Return all versions, up to ``load_id``, of existing keys changed by that load, for before/after comparison."""
    keys_in_load = (
        satellite.where(col("load_id") == load_id).select(entity.hash_key).distinct()
    )
    changed_keys = keys_in_load.join(
        hub.where(col("load_id") < load_id), entity.hash_key, "semi"
    )
    history = lookup(
        satellite.where(col("load_id") <= load_id),
        changed_keys,
        entity.hash_key,
        "semi",
    )
    return history.select(
        *entity.key, "load_id", "source_row", "load_dts", *entity.attributes
    )


def audit_scd2_validity(dimension: DataFrame, key: str) -> DataFrame:
    """Audit each multi-version key in an SCD2 dimension for a single current row and contiguous validity periods.

    Periods are contiguous if, at every boundary after the first, as many periods end as start.
    """
    boundaries = stack(lit(2), "dt_valid_from", lit(1), "dt_valid_to", lit(-1)).alias(
        "time", "step"
    )
    is_period_start = col("step") > 0
    return (
        dimension.select(key, "fl_is_current", boundaries)
        .where(isnotnull("time"))
        .groupBy(key, "time")
        .agg(
            F.sum("step").alias("balance"),
            count_if(is_period_start).alias("versions"),
            count_if(is_period_start & col("fl_is_current")).alias("current_versions"),
        )
        .groupBy(key)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("current_versions").alias("current_versions"),
            F.max(when(col("current_versions") > 0, col("time"))).alias(
                "current_since"
            ),
            ((F.sum(F.abs("balance")) == 1) & (min_by("balance", "time") == 1)).alias(
                "is_unbroken"
            ),
        )
        .where(col("versions") > 1)
    )


def compute_key_overlap(
    landed_df: DataFrame, key_columns: Sequence[str], load_ids: Sequence[str]
) -> DataFrame:
    """For each pair of ``load_ids``, count the ``shared_keys`` and the ``row_pairs`` that joining them would produce.

    Rows are pre-aggregated by key and load, so a key contributes at most one row per monthly load despite duplicates.
    """
    pair_columns = ["earlier_load_id", "later_load_id"]
    prior_loads_window = (
        Window.partitionBy(*key_columns)
        .orderBy("load_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_counts = (
        landed_df.where(all_not_null(key_columns))
        .groupBy(*key_columns, "load_id")
        .count()
        .withColumn(
            "earlier", collect_list(struct("load_id", "count")).over(prior_loads_window)
        )
        .withColumn("earlier", explode("earlier"))
        .groupBy(
            col("earlier.load_id").alias(pair_columns[0]),
            col("load_id").alias(pair_columns[1]),
        )
        .agg(
            count("*").alias("shared_keys"),
            F.sum(col("earlier.count") * col("count")).alias("row_pairs"),
        )
    )
    load_pairs = create_small_df(
        landed_df.sparkSession,
        list(combinations(sorted(load_ids), 2)),
        dict.fromkeys(pair_columns, "string"),
    )
    return load_pairs.join(overlap_counts, pair_columns, "left").fillna(0)


def compute_fact_drift(
    orders: DataFrame, lines: DataFrame, lineitem: Entity
) -> DataFrame:
    """Compute, by supplier, how much the append-only fact table overstates line items that it stores more than once.

    A line item has one fact row per combination of version and order customer. Multiplying the two counts
    avoids materializing the duplicate rows.
    """
    multi_customer_orders = (
        orders.where(all_not_null(["o_orderkey", "o_custkey"]))
        .groupBy("o_orderkey")
        .agg(count_distinct("o_custkey").alias("customers"))
        .where(col("customers") > 1)
    )
    line_totals = (
        versions(lines.where(all_not_null(lineitem.key)), lineitem)
        .rows.groupBy(*lineitem.key)
        .agg(
            count("*").alias("versions"),
            F.sum(net_revenue()).alias("revenue"),
            max_by(net_revenue(), struct("load_id", "load_row")).alias("last_revenue"),
        )
    )
    return (
        lookup(line_totals, multi_customer_orders, {"l_orderkey": "o_orderkey"})
        .fillna({"customers": 1})
        .withColumn("fact_rows", col("versions") * col("customers"))
        .where(col("fact_rows") > 1)
        .groupBy("l_suppkey")
        .agg(
            count("*").alias("repeated_lines"),
            F.sum(col("fact_rows") - 1).alias("extra_rows"),
            sum_or_zero(col("revenue") * col("customers")).alias("fact_revenue"),
            sum_or_zero("last_revenue").alias("current_revenue"),
        )
    )


def count_stale_fact_rows(fact: DataFrame, vault: Mapping[str, DataFrame]) -> DataFrame:
    """Count, by load, stored fact rows whose order arrived or changed later. Only a rebuild refreshes these rows.

    ``rows_with_old_customers`` counts rows whose order has since gained a customer missing from the line version.
    ``misdated_revenue`` is the revenue that reports by order date omit or attribute to the wrong day.
    """
    customer_counts = (
        vault["lnk_order_customer"]
        .groupBy("o_orderkey")
        .agg(count("*").alias("customers"))
    )
    headers = latest(vault["sat_order"], "o_orderkey").select(
        "o_orderkey",
        "o_orderstatus",
        "o_orderpriority",
        date_key("o_orderdate").alias("order_date"),
    )
    orders = headers.join(customer_counts, "o_orderkey", "left").withColumn(
        "is_known", lit(True)
    )
    joined_df = lookup(
        _aggregate_fact_by_order(fact, vault["lnk_lineitem"]),
        orders,
        {"l_orderkey": "o_orderkey"},
    )

    has_order = isnotnull("co_order")
    is_misdated = ~equal_null("fk_order_date", "order_date")
    stale_conditions = {
        "rows_before_their_order": col("is_known") & ~has_order,
        "rows_with_old_status": has_order
        & ~equal_null("co_order_status", "o_orderstatus"),
        "rows_with_old_priority": has_order
        & ~equal_null("co_order_priority", "o_orderpriority"),
        "rows_with_old_date": has_order & is_misdated,
        "rows_with_old_customers": has_order & (col("shown") < col("customers")),
    }
    return joined_df.groupBy("load_dts").agg(
        F.sum("rows").alias("fact_rows"),
        *(
            F.sum(when(is_stale, col("rows")).otherwise(0)).alias(name)
            for name, is_stale in stale_conditions.items()
        ),
        sum_or_zero(when(is_misdated, col("revenue"))).alias("misdated_revenue"),
    )


def _aggregate_fact_by_order(fact: DataFrame, link: DataFrame) -> DataFrame:
    """Aggregate fact ``rows`` and ``revenue`` by ``l_orderkey``, load, order header and customer count (``shown``).

    Only lines with multiple rows are grouped to count their customers, and only rows with a null order key are joined
    to the link. All other rows are partially aggregated by order before any shuffle.
    """
    version_columns = (
        "load_dts",
        "co_order",
        "co_order_status",
        "co_order_priority",
        "fk_order_date",
    )
    line_key, duplicate_filter = KeyFilter.of_repeats(fact, col("id_order_line"))
    duplicate_df, unique_df = split_by_key_filters(
        fact, KeyFilter(line_key, checkpoint_to_storage(duplicate_filter))
    )
    duplicate_totals = duplicate_df.groupBy(line_key, *version_columns).agg(
        count("*").alias("rows"),
        count_distinct("fk_customer").alias("shown"),
        F.sum("vl_net_revenue").alias("revenue"),
    )
    has_customer = isnotnull("fk_customer").cast("int")
    line_totals = duplicate_totals.union(
        unique_df.select(
            line_key, *version_columns, lit(1), has_customer, "vl_net_revenue"
        )
    )

    order_key_lookup = link.selectExpr("hk_lineitem AS id_order_line", "l_orderkey")
    order_key_lookup = split_by_key_filters(
        order_key_lookup, KeyFilter.of(fact.where(isnull("co_order")), line_key)
    ).caught.hint("merge")
    orphan_lines = lookup(
        line_totals.where(isnull("co_order")), order_key_lookup, "id_order_line"
    )
    matched_lines = line_totals.where(isnotnull("co_order")).withColumn(
        "l_orderkey", col("co_order")
    )
    by_order = matched_lines.unionByName(orphan_lines).groupBy(
        "l_orderkey", *version_columns, "shown"
    )
    return by_order.agg(F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"))


def _combine_metrics(metric_dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
