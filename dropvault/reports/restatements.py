"""Revenue restatements by load and order month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    expr,
    isnull,
    lag,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from dropvault.functions.calendar import month_start
from dropvault.functions.measures import net_revenue
from dropvault.functions.text import all_not_null
from dropvault.operators.history import ARRIVAL_ORDER, get_last_rows
from dropvault.operators.joins import prefilter_by_keys, union_all
from dropvault.sources.archive import load_ids
from dropvault.sources.tables import Table
from dropvault.sources.warehouse import Warehouse

RESTATEMENTS = "sum_revenue_restatements"
RESTATEMENT_INPUTS = ("sat_order", "sat_lineitem")

_LINE_KEY = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")
_ORDER_KEYS = {"sat_order": "o_orderkey", "sat_lineitem": "l_orderkey"}
_CAUSES = ("added", "corrected", "moved_in", "moved_out")

# Leave headroom below the maximum decimal precision so that adding sums preserves all four decimal places.
_AMOUNT_TYPE = "decimal(33,4)"


def restatements(
    vault: Mapping[str, DataFrame],
    loads: Sequence[str],
    previous: DataFrame | None = None,
) -> DataFrame:
    """Build a revenue bridge for each of the ``loads`` and each ``order_month`` with lines before or after that load.

    ``added`` is revenue from new lines; ``corrected`` is the change to existing lines that stay in the same month.
    Existing lines whose order arrived late or was redated are ``moved_out`` at their old revenue and ``moved_in`` at
    their new revenue. Lines without a dated order have a null month, and null revenue counts as 0.

    If ``previous`` holds the prior load's bridges, their ``closing_revenue`` and ``closing_lines`` are carried forward,
    and ``vault`` only needs the history of orders affected by ``loads``.
    """
    deltas = (
        _compute_monthly_deltas(_compute_order_changes(vault))
        .groupBy("order_month", "load_id")
        .agg(*_sum_amounts(*_CAUSES), F.sum("lines").alias("lines"))
    )
    deltas = deltas.withColumn(
        "change", expr("added + corrected + moved_in - moved_out").cast(_AMOUNT_TYPE)
    )
    if previous is not None:
        opening_balances = previous.selectExpr(
            "order_month",
            "load_id",
            f"CAST(closing_revenue AS {_AMOUNT_TYPE}) AS change",
            "closing_lines AS lines",
        )
        deltas = deltas.where(col("load_id").isin(list(loads))).unionByName(
            opening_balances, allowMissingColumns=True
        )

    def sum_where(col_name: str, condition: str) -> Column:
        return expr(f"zeroifnull(sum({col_name}) FILTER (WHERE {condition}))").cast(
            "decimal(38,4)"
        )

    return (
        deltas.withColumnRenamed("load_id", "moved_by")
        .withColumn("load_id", explode(lit(list(loads)).cast("array<string>")))
        .where("moved_by <= load_id")
        .groupBy("load_id", "order_month")
        .agg(
            sum_where("change", "moved_by < load_id").alias("opening_revenue"),
            *(sum_where(cause, "moved_by = load_id").alias(cause) for cause in _CAUSES),
            sum_where("change", "true").alias("closing_revenue"),
            expr("sum(lines) FILTER (WHERE moved_by < load_id)").alias("opening_lines"),
            F.sum("lines").alias("closing_lines"),
        )
        .where("opening_lines > 0 OR closing_lines > 0")
        .drop("opening_lines")
    )


def publish_restatements(warehouse: Warehouse) -> DataFrame:
    """Refresh the stored revenue bridges from the vault and return them.

    A new load appends its own rows, shuffling only the history of the affected orders. An out-of-order load changes
    the opening balances of later loads, so their bridges are recomputed.
    """
    table = warehouse.mart(RESTATEMENTS)
    with warehouse.vault_news(RESTATEMENTS, RESTATEMENT_INPUTS) as changes:
        new_loads = _get_vault_load_ids(changes.rows)
        if not changes.continues:
            table.replace_parts(
                restatements(changes.rows, new_loads),
                col("load_id"),
                drop=table.parts(),
            )
        elif new_loads:
            _write_revenue_bridges(
                new_loads[0], table, warehouse.read_vault(RESTATEMENT_INPUTS)
            )
    return table.read()


def _write_revenue_bridges(
    start_load_id: str, table: Table, vault: Mapping[str, DataFrame]
) -> None:
    """Write bridges from ``start_load_id`` onward, starting from the preceding stored load's closing balances."""
    is_recent = col("load_id") >= start_load_id
    recent = {name: df.where(is_recent) for name, df in vault.items()}
    affected_orders = union_all(
        recent[name].select(key).toDF("order") for name, key in _ORDER_KEYS.items()
    )
    history = {
        name: recent[name].union(
            prefilter_by_keys(vault[name].where(~is_recent), key, affected_orders)
        )
        for name, key in _ORDER_KEYS.items()
    }
    prior_loads = [load for load in table.parts() if load < start_load_id]
    bridges = restatements(
        history, _get_vault_load_ids(recent), table.read(prior_loads[-1:])
    )
    table.replace_parts(
        bridges, col("load_id"), drop=set(table.parts()) - set(prior_loads)
    )


def _get_vault_load_ids(vault: Mapping[str, DataFrame]) -> list[str]:
    return load_ids(union_all(df.select("load_id") for df in vault.values()))


def _compute_order_changes(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate changes per order and load: new ``lines``, ``added`` and ``corrected`` revenue, and any new ``header``.

    Rows are first deduplicated by key and load, so window partition size is bounded by the number of loads.
    """
    lines = get_last_rows(
        vault["sat_lineitem"].where(all_not_null(_LINE_KEY)),
        [*_LINE_KEY, "load_id"],
        ARRIVAL_ORDER,
    )
    revenue = zeroifnull(net_revenue())
    previous_revenue = lag(revenue).over(
        Window.partitionBy(*_LINE_KEY).orderBy("load_id")
    )
    line_changes = lines.select(
        col("l_orderkey").alias("o_orderkey"),
        "load_id",
        isnull(previous_revenue).cast("long").alias("lines"),
        when(isnull(previous_revenue), revenue).alias("added"),
        (revenue - previous_revenue).alias("corrected"),
    )
    header = struct(*ARRIVAL_ORDER, month_start("o_orderdate").alias("month")).alias(
        "header"
    )
    events = line_changes.unionByName(
        vault["sat_order"].select("o_orderkey", "load_id", header),
        allowMissingColumns=True,
    )
    return events.groupBy("o_orderkey", "load_id").agg(
        zeroifnull(F.sum("lines")).alias("lines"),
        *_sum_amounts("added", "corrected"),
        F.max("header").alias("header"),
    )


def _compute_monthly_deltas(changes: DataFrame) -> DataFrame:
    """Split each order change into revenue and line count deltas for its current and previous order months."""
    running_window = Window.partitionBy("o_orderkey").orderBy("load_id")
    prior_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    states = changes.withColumns(
        {
            "month": last("header", ignorenulls=True).over(running_window)["month"],
            "old_month": last("header", ignorenulls=True).over(prior_window)["month"],
            "old_revenue": zeroifnull(
                F.sum(col("added") + col("corrected")).over(prior_window)
            ).cast(_AMOUNT_TYPE),
            "old_lines": zeroifnull(F.sum("lines").over(prior_window)),
        }
    )
    return states.withColumn("stays", equal_null("month", "old_month")).selectExpr(
        "load_id",
        """inline(array(
            struct(month AS order_month, added, if(stays, corrected, 0) AS corrected,
                if(stays, 0, old_revenue + corrected) AS moved_in, 0 AS moved_out, lines + old_lines AS lines),
            struct(old_month AS order_month, 0 AS added, 0 AS corrected,
                0 AS moved_in, if(stays, 0, old_revenue) AS moved_out, -old_lines AS lines)))""",
    )


def _sum_amounts(*names: str) -> list[Column]:
    return [zeroifnull(F.sum(name)).cast(_AMOUNT_TYPE).alias(name) for name in names]
