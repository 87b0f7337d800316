"""Staging and vault jobs over an archive. Jobs that write tables use a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit

from dropvault.model.vault_tables import HUB, LINK
from dropvault.operators.joins import union_with_label
from dropvault.session import run_concurrently
from dropvault.sources.archive import DEFAULT_LOAD, Archive, load_ids
from dropvault.sources.warehouse import Warehouse
from dropvault.vault import business, changes
from dropvault.vault.load import load_vault
from dropvault.vault.parking import load_without_orphans
from dropvault.vault.staging import stage

_FIRST_SEEN_COLUMNS = ("load_dts", "record_source")


def stage_customer(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Stage one load of customers with their business date, hash keys and hashdiff."""
    return _stage_load(Archive(spark, folder), "customer", load_id).drop("load_row")


def stage_lineitem(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Stage one load of line items with the link hash key, the three parent hash keys and the hashdiff."""
    hash_columns = ["hk_lineitem", "hk_order", "hk_part", "hk_supplier", "hd_lineitem"]
    staged = _stage_load(Archive(spark, folder), "lineitem", load_id)
    return staged.select("source_row", "l_linenumber", "effective_from", *hash_columns)


def stage_all_entities(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Stage every row of one load with its hash key, hashdiff and parent link key, if any."""
    archive, staged = Archive(spark, folder), {}
    for entity in archive.model.entities():
        link_keys = [
            link.hash_key
            for link in archive.model.vault_tables([entity.name], LINK)
            if entity.hub
        ]
        staged[entity.name] = _stage_load(archive, entity.name, load_id).select(
            "source_row",
            col(entity.hash_key).alias("hash_key"),
            (col(link_keys[0]) if link_keys else lit(None).cast("string")).alias(
                "link_key"
            ),
            col(entity.hashdiff).alias("hashdiff"),
        )
    return union_with_label("entity", staged)


def hubs_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all hubs and return each business key with its first-seen load metadata."""
    archive = Archive(spark, folder)
    hubs = archive.model.vault_tables(kind=HUB)
    stored = _backfill_vault(archive, [hub.name for hub in hubs])
    keys = {
        hub.name: stored[hub.name].select(
            hub.hash_key, *hub.business_key, *_FIRST_SEEN_COLUMNS
        )
        for hub in hubs
    }
    columns = ["hash_key", "business_key", *_FIRST_SEEN_COLUMNS]
    return union_with_label(
        "hub_name", {name: df.toDF(*columns) for name, df in keys.items()}
    )


def links_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the links between two hubs and return each key pair with its first-seen load metadata."""
    archive = Archive(spark, folder)
    links = [
        link for link in archive.model.vault_tables(kind=LINK) if len(link.parents) == 2
    ]
    stored = _backfill_vault(archive, [link.name for link in links])
    pairs = {
        link.name: stored[link.name].select(
            link.hash_key, *link.parents, *_FIRST_SEEN_COLUMNS
        )
        for link in links
    }
    columns = ["hash_key", "first_key", "second_key", *_FIRST_SEEN_COLUMNS]
    return union_with_label(
        "link_name", {name: df.toDF(*columns) for name, df in pairs.items()}
    )


def link_lineitem_increment(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Return the rows that a load inserts into the line item link after all earlier loads."""
    return _compute_increment(Archive(spark, folder), "lnk_lineitem", load_id)


def sat_part_supplier_increment(
    spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD
) -> DataFrame:
    """Return the versions that a full snapshot of offers inserts into their satellite after all earlier loads."""
    return _compute_increment(Archive(spark, folder), "sat_part_supplier", load_id)


def sat_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full version history of all customers."""
    return _build_history(Archive(spark, folder), "sat_customer")


def sat_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full version history of all order headers."""
    return _build_history(Archive(spark, folder), "sat_order")


def sat_lineitem_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full version history of all line items."""
    return _build_history(Archive(spark, folder), "sat_lineitem")


def sat_master_data_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hashes and load metadata of every region, nation, supplier and part version."""
    archive, histories = Archive(spark, folder), {}
    for name, df in _backfill_vault(
        archive, ["sat_region", "sat_nation", "sat_supplier", "sat_part"]
    ).items():
        entity = archive.model.vault_table(name).entity
        hash_exprs = [
            f"{entity.hash_key} AS hash_key",
            f"{entity.hashdiff} AS hashdiff",
        ]
        histories[name] = df.selectExpr(
            *hash_exprs, "effective_from", "load_dts", "record_source", "source_row"
        )
    return union_with_label("sat_name", histories)


def sat_late_drop_repair(
    spark: SparkSession, folder: str, late_load_id: str = "202510"
) -> DataFrame:
    """Return the customer history rows to insert and retire when a monthly load arrives out of order."""
    archive = Archive(spark, folder)
    return changes.compute_late_load_corrections(
        archive.landed("customer"), archive.model["customer"], late_load_id
    )


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of each customer attribute whose normalized value changed."""
    archive = Archive(spark, folder)
    return changes.detect_attribute_changes(
        archive.landed("customer"), archive.model["customer"]
    )


def offer_snapshot_diff(
    spark: SparkSession,
    folder: str,
    old_load_id: str = "202512",
    new_load_id: str = DEFAULT_LOAD,
) -> DataFrame:
    """Return the offers added, removed or changed between two snapshots, with old and new quantity and cost."""
    archive = Archive(spark, folder)
    return changes.diff_snapshots(
        archive.landed("partsupp"), archive.model["partsupp"], old_load_id, new_load_id
    ).select(
        "ps_partkey",
        "ps_suppkey",
        "change_kind",
        col("old.ps_availqty").alias("old_availqty"),
        col("new.ps_availqty").alias("new_availqty"),
        col("old.ps_supplycost").alias("old_supplycost"),
        col("new.ps_supplycost").alias("new_supplycost"),
    )


def customer_nation_effectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the effectivity satellite for the customer-nation relationship."""
    table = Warehouse.scratch(spark).business_vault("eff_customer_nation")
    table.replace(
        business.build_effectivity(
            Archive(spark, folder).snapshots("customer"), ["c_custkey"], "c_nationkey"
        )
    )
    return table.read()


def key_presence_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the loads in which customer, supplier and part keys were added, deleted or restored."""
    archive = Archive(spark, folder)
    entities = ["customer", "supplier", "part"]

    def get_status_changes(name: str) -> DataFrame:
        landed = archive.landed(name)
        key = archive.model[name].key
        return business.detect_presence_changes(landed, key, load_ids(landed)).toDF(
            "business_key", "load_id", "status"
        )

    table = Warehouse.scratch(spark).business_vault("key_presence")
    changes_by_entity = dict(
        zip(entities, run_concurrently(spark, get_status_changes, entities))
    )
    business.append_new_loads(table, union_with_label("entity", changes_by_entity))
    return table.read()


def offer_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the point-in-time (PIT) table of the offer, part and supplier versions valid at each load."""
    archive = Archive(spark, folder)
    landing = archive.landing(["partsupp", "part", "supplier"])
    pit_rows = business.build_point_in_time(
        landing, archive.model, archive.model["partsupp"], load_ids(landing["partsupp"])
    )
    table = Warehouse.scratch(spark).business_vault("pit_part_supplier")
    business.append_new_loads(
        table, pit_rows.withColumnRenamed("partsupp_load_id", "offer_load_id")
    )
    return table.read()


def orders_with_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its customer's market segment and account balance as of the order date."""
    archive = Archive(spark, folder)
    orders = archive.current("orders").select("o_orderkey", "o_custkey", "o_orderdate")
    return business.with_version_as_of(
        orders,
        ["o_custkey"],
        "o_orderdate",
        archive.landed("customer"),
        archive.model["customer"],
    ).select(*orders.columns, "effective_from", "c_mktsegment", "c_acctbal")


def customer_same_as_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the same-as link of customer keys connected by shared phone numbers and addresses."""
    customers = Archive(spark, folder).landed("customer")
    clusters = business.build_same_as_clusters(
        customers, "c_custkey", ["c_phone", "c_address"]
    )
    table = Warehouse.scratch(spark).business_vault("sal_customer")
    table.replace(clusters.withColumnRenamed("master", "master_custkey"))
    return table.read()


def _stage_load(archive: Archive, entity: str, load_id: str) -> DataFrame:
    return stage(
        archive.landed(entity).where(col("load_id") == load_id), archive.model[entity]
    )


def _backfill_vault(archive: Archive, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Apply all loads to an empty vault and return the named tables."""
    warehouse = Warehouse.scratch(archive.spark)
    load_vault(warehouse, archive.landing(archive.model.feeding(tables)), tables=tables)
    return warehouse.read_vault(tables)


def _build_history(archive: Archive, table_name: str) -> DataFrame:
    return _backfill_vault(archive, [table_name])[table_name].select(
        archive.model.vault_table(table_name).shown_columns
    )


def _compute_increment(archive: Archive, table_name: str, load_id: str) -> DataFrame:
    """Return the rows that a load inserts into a vault table that already contains all earlier loads."""
    table = archive.model.vault_table(table_name)
    warehouse = Warehouse.scratch(archive.spark)
    load_vault(
        warehouse,
        archive.landing([table.entity.name], where=col("load_id") < load_id),
        tables=[table_name],
    )
    load_vault(warehouse, archive.landing([table.entity.name]), load_id, [table_name])
    return (
        warehouse.vault(table_name)
        .read()
        .where(col("load_id") == load_id)
        .select(table.shown_columns)
    )
