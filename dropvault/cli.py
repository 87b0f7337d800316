"""CLI with one subcommand per step of the monthly job. Exits with status 1 if a delivery, check or gate fails."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from dropvault.jobs import get_archive_jobs
from dropvault.landing import audit
from dropvault.landing.ingest import IngestFailed, catch_up, ingest
from dropvault.model import DeclarationError, Model, read_model, sales_model
from dropvault.plans.monthly import (
    GATES,
    ChecksFailed,
    NotLanded,
    RunFailed,
    backfill_vault,
    build_landed,
    check_and_publish,
    complete_landing,
    run_month,
)
from dropvault.plans.repair import replace_load
from dropvault.quality import sign_off
from dropvault.quality.reconciliation import (
    ReconciliationError,
    reconcile,
    require_reconciled,
)
from dropvault.quality.suites import check_star, check_vault, findings
from dropvault.quality.verification import count_stale_fact_rows
from dropvault.reports.restatements import publish_restatements
from dropvault.session import build_session, checkpoint_to_storage
from dropvault.sources.csv_drops import DropFolder, require_load_id
from dropvault.sources.upserts import get_live_rows
from dropvault.sources.warehouse import Warehouse
from dropvault.star.fact import FACT, compute_revenue_by_nation_and_month
from dropvault.star.publish import STAR, rebuild_fact
from dropvault.vault.parking import load_without_orphans
from dropvault.vault.staging import stage

log = logging.getLogger("dropvault")

MAX_DISPLAY_ROWS = 100

_HANDLED_ERRORS = (
    DeclarationError,
    IngestFailed,
    NotLanded,
    ChecksFailed,
    ReconciliationError,
    RunFailed,
    audit.AuditGateFailed,
)

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse's tables"},
    "--drops": {
        "required": True,
        "help": "folder with a subfolder per load, or a path with {load_id} in it",
    },
    "--archive": {
        "required": True,
        "help": "folder of archived drops as Parquet tables",
    },
    "--load-id": {
        "required": True,
        "type": require_load_id,
        "help": "the month, as YYYYMM",
    },
    "--model": {
        "type": Path,
        "help": "folder of entity declarations (default: the sales model)",
    },
    "--entity": {
        "action": "append",
        "help": "only this entity, enabled or not; may be repeated",
    },
    "--run-id": {"help": "the name of the run in the audit"},
    "--quarantine": {
        "action": "store_true",
        "help": "set bad lines aside instead of failing their delivery",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild vault and star from this load alone",
    },
    "--gate": {
        "choices": GATES,
        "default": GATES[0],
        "help": "what a failed vault check holds back",
    },
    "--withdraw": {
        "action": "store_true",
        "help": "take the load out without putting anything in its place",
    },
    "--report": {
        "action": "append",
        "choices": sign_off.REPORTS,
        "help": "only this report; may be repeated",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting",
    },
    "--output": {
        "help": f"new folder for the whole result as Parquet (default: print {MAX_DISPLAY_ROWS} rows)"
    },
    "name": {
        "choices": get_archive_jobs(),
        "metavar": "NAME",
        "help": "a name that the command 'jobs' lists",
    },
    "statement": {"help": "a query in Spark SQL"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    parser = ArgumentParser(prog="dropvault", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in [*options.split(), "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])

    args = parser.parse_args(argv)
    try:
        args.command(args)
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _run(args: Namespace) -> None:
    """Process one CSV drop end to end: landing, vault load, quality checks, star schema and audit gate."""
    warehouse = _open_warehouse(args)
    run = run_month(
        warehouse, DropFolder(warehouse.spark, args.drops), args.load_id, args.run_id
    )
    log.info("run %s of load %s: %s", run.run_id, run.load_id, run.status)


def _ingest(args: Namespace) -> None:
    """Ingest one drop into the landing tables."""
    warehouse = _open_warehouse(args)
    drops = DropFolder(warehouse.spark, args.drops)
    ingest(
        warehouse,
        drops,
        args.load_id,
        args.entity,
        args.run_id or audit.MANUAL_RUN,
        args.quarantine,
    )


def _catch_up(args: Namespace) -> None:
    """Ingest every delivery that has no successful attempt in the audit log."""
    warehouse = _open_warehouse(args)
    drops = DropFolder(warehouse.spark, args.drops)
    catch_up(
        warehouse, drops, args.entity, args.run_id or audit.MANUAL_RUN, args.quarantine
    )


def _backfill(args: Namespace) -> None:
    """Backfill a new warehouse's vault from all drops that can be fully ingested."""
    warehouse = _open_warehouse(args)
    backfill_vault(warehouse, DropFolder(warehouse.spark, args.drops), args.entity)


def _build(args: Namespace) -> None:
    """Apply an ingested load to the vault, run checks, and publish the star schema. Incomplete loads are rejected."""
    build_landed(_open_warehouse(args), args.load_id, args.full_refresh, args.gate)


def _build_with_late_arrivals(args: Namespace) -> None:
    """Like build, but park orphan rows and release those whose parents have arrived. Rebuilds the star schema."""
    warehouse = _open_warehouse(args)
    load_without_orphans(warehouse, complete_landing(warehouse, args.load_id))
    check_and_publish(warehouse, full_refresh=True, gate=args.gate)


def _replace_load(args: Namespace) -> None:
    """Replace a load with a corrected drop across the warehouse, or withdraw it. Other months are preserved."""
    warehouse = _open_warehouse(args)
    replace_load(
        warehouse,
        DropFolder(warehouse.spark, args.drops),
        args.load_id,
        args.withdraw,
        args.gate,
    )


def _count_stale_rows(args: Namespace) -> None:
    """Count fact rows whose order arrived or changed after they were appended."""
    warehouse = _open_warehouse(args)
    _write_or_show(
        count_stale_fact_rows(
            warehouse.mart(FACT).read(), warehouse.read_vault(STAR[FACT].inputs)
        ),
        args,
    )


def _rebuild_fact(args: Namespace) -> None:
    """Rebuild only the fact table from the stored vault, and report the changes."""
    _write_or_show(rebuild_fact(_open_warehouse(args)), args)


def _reconcile(args: Namespace) -> None:
    """Reconcile the landing tables against the vault, and fail if any row is missing."""
    warehouse = _open_warehouse(args)
    landing_dfs = {
        entity.name: warehouse.landing(entity).read()
        for entity in warehouse.model.entities(args.entity)
    }
    report_df = checkpoint_to_storage(reconcile(warehouse, landing_dfs))
    _write_or_show(report_df, args)
    require_reconciled(report_df)


def _check(args: Namespace) -> None:
    """Run the data quality checks on the entire stored vault and star schema."""
    warehouse = _open_warehouse(args)
    star_dfs = warehouse.read_mart(
        name for name in STAR if warehouse.mart(name).exists()
    )
    if failures := findings(check_vault(warehouse)) + (
        findings(check_star(star_dfs)) if star_dfs else []
    ):
        raise ChecksFailed(failures, {})
    log.info("all checks passed")


def _check_audit_gate(args: Namespace) -> None:
    """Fail unless a run has ingested every enabled entity."""
    warehouse = _open_warehouse(args)
    expected_entities = [entity.name for entity in warehouse.model.entities()]
    audit.require_passed(
        warehouse.audit.read(),
        expected_entities,
        args.load_id,
        args.run_id or audit.MANUAL_RUN,
    )


def _verify(args: Namespace) -> None:
    """Report the sign-off metrics for a load."""
    _write_or_show(sign_off.summary(_open_warehouse(args), args.load_id), args)


def _sign_off(args: Namespace) -> None:
    """Generate a load's sign-off reports: metrics, changed customers, their validity, overlap, audit and violations."""
    warehouse = _open_warehouse(args)
    report_names = args.report or sign_off.REPORTS
    if args.output:
        sign_off.write_reports(warehouse, args.load_id, args.output, report_names)
        return
    for name in report_names:
        print(name)
        _write_or_show(sign_off.REPORTS[name](warehouse, args.load_id), args)


def _report_revenue(args: Namespace) -> None:
    """Report order lines and net revenue by customer nation and order month."""
    _write_or_show(
        compute_revenue_by_nation_and_month(_open_warehouse(args).read_mart(STAR)), args
    )


def _report_restatements(args: Namespace) -> None:
    """Report how each load restated revenue by order month. Results for previously reported loads are reused."""
    _write_or_show(
        publish_restatements(_open_warehouse(args)).orderBy("load_id", "order_month"),
        args,
    )


def _run_sql(args: Namespace) -> None:
    """Query the stored tables by name. stg_<entity> is a landing table with its hash columns added."""
    warehouse = _open_warehouse(args)
    for name, table in warehouse.stored_tables().items():
        get_live_rows(table.read()).createOrReplaceTempView(name)
    for entity in warehouse.model.declared:
        stage(warehouse.landing(entity).read(), entity).createOrReplaceTempView(
            f"stg_{entity.name}"
        )
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _compact(args: Namespace) -> None:
    """Compact the small files that streaming writes leave in vault tables. Concurrent appends are preserved."""
    for table in _open_warehouse(args).vault_tables(args.entity):
        table.rewrite(table.parts(), lambda df: df)


def _list_unused_folders(args: Namespace) -> None:
    """List folders left by superseded or failed writes. They are safe to delete while no job is running."""
    for table in _open_warehouse(args).stored_tables().values():
        for folder in table.unused_folders():
            print(folder)


def _validate(args: Namespace) -> None:
    """Validate the entity declarations, and list the vault tables derived from them."""
    model = _load_model(args)
    for entity in model.declared:
        table_names = ", ".join(
            table.name for table in model.vault_tables([entity.name])
        )
        print(
            f"{entity.name} ({entity.load_type}{'' if entity.enabled else ', disabled'}): {table_names}"
        )


def _list_jobs(_: Namespace) -> None:
    """List the available archive jobs."""
    for name, job in get_archive_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(args: Namespace) -> None:
    """Run a job against an archive."""
    job = get_archive_jobs()[args.name]
    job_kwargs = _parse_assignments(args.set)
    for name, parameter in inspect.signature(job).parameters.items():
        if name in job_kwargs and isinstance(parameter.default, date):
            job_kwargs[name] = date.fromisoformat(job_kwargs[name])
    _write_or_show(
        job(
            build_session(settings=_parse_assignments(args.conf)),
            args.archive,
            **job_kwargs,
        ),
        args,
    )


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


def _load_model(args: Namespace) -> Model:
    return read_model(args.model) if args.model else sales_model()


def _open_warehouse(args: Namespace) -> Warehouse:
    model = _load_model(args)
    return Warehouse(
        build_session(settings=_parse_assignments(args.conf)), args.warehouse, model
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


_COMMANDS = {
    "run": (_run, "--warehouse --drops --load-id --run-id --model"),
    "ingest": (
        _ingest,
        "--warehouse --drops --load-id --entity --run-id --quarantine --model",
    ),
    "catch-up": (
        _catch_up,
        "--warehouse --drops --entity --run-id --quarantine --model",
    ),
    "backfill": (_backfill, "--warehouse --drops --entity --model"),
    "build": (_build, "--warehouse --load-id --full-refresh --gate --model"),
    "admit": (_build_with_late_arrivals, "--warehouse --load-id --gate --model"),
    "replace-load": (
        _replace_load,
        "--warehouse --drops --load-id --withdraw --gate --model",
    ),
    "stale": (_count_stale_rows, "--warehouse --output --model"),
    "rebuild-fact": (_rebuild_fact, "--warehouse --output --model"),
    "reconcile": (_reconcile, "--warehouse --entity --output --model"),
    "check": (_check, "--warehouse --model"),
    "gate": (_check_audit_gate, "--warehouse --load-id --run-id --model"),
    "verify": (_verify, "--warehouse --load-id --output --model"),
    "sign-off": (_sign_off, "--warehouse --load-id --report --output --model"),
    "revenue": (_report_revenue, "--warehouse --output --model"),
    "restatements": (_report_restatements, "--warehouse --output --model"),
    "sql": (_run_sql, "statement --warehouse --output --model"),
    "compact": (_compact, "--warehouse --entity --model"),
    "unused": (_list_unused_folders, "--warehouse --model"),
    "validate": (_validate, "--model"),
    "jobs": (_list_jobs, ""),
    "job": (_run_job, "name --archive --set --output"),
}
