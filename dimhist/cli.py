"""Command-line interface.

The exit code is 0 on success, 1 if Spark fails, 2 if the command is rejected, and 3 if a check finds
problems or differences.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from dimhist.errors import DimensionError
from dimhist.functions.dates import to_run_date
from dimhist.jobs.catch_up import catch_up, withdraw_load
from dimhist.jobs.load import (
    check,
    first_load,
    get_live_table,
    load,
    load_and_publish,
    publish,
)
from dimhist.jobs.retention import retire
from dimhist.jobs.schedule import scheduled_load
from dimhist.operators.reconcile import reconcile
from dimhist.plans import discover_jobs
from dimhist.session import job_session
from dimhist.sources.catalog import Warehouse
from dimhist.sources.scratch import materialize
from dimhist.spec import LoadSpec


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dimhist").setLevel(logging.INFO)
    warehouse = Warehouse(
        job_session(f"dimhist {args.command}"), args.root, args.prefix
    )
    try:
        for (database, table), path in args.attach:
            if not warehouse.database(database).has(table):
                warehouse.create_database(database).attach(table, path)
        return _run(warehouse, args)
    except DimensionError as error:
        print(f"dimhist: {error}", file=sys.stderr)
        return 2
    except AnalysisException as spark_error:
        print(f"dimhist: {spark_error}", file=sys.stderr)
        return 1


def _run(warehouse: Warehouse, args: argparse.Namespace) -> int:
    match args.command:
        case "load":
            job = load_and_publish if args.publish else load
            job(
                warehouse,
                args.spec,
                args.run_date,
                files=args.files,
                allow_empty=args.allow_empty,
            )
        case "first-load":
            first_load(
                warehouse,
                args.spec,
                args.run_date,
                files=args.files,
                allow_empty=args.allow_empty,
            )
        case "publish":
            publish(warehouse, args.spec, args.run_date, allow_empty=args.allow_empty)
        case "scheduled-load":
            ledger_entry = scheduled_load(
                warehouse.spark, args.folder, args.run_date, args.spec, args.prefix
            )
            print(ledger_entry.asDict())
            return 0 if ledger_entry.status == "loaded" else 2
        case "expire":
            for load_date, freed_bytes in (
                get_live_table(warehouse, args.spec).expire(args.keep).items()
            ):
                print(
                    f"dropped the backup before {load_date}, which freed {freed_bytes} bytes"
                )
        case "retire":
            retire(
                warehouse.database(args.database),
                warehouse.create_database(args.archive),
            )
        case "unused":
            print(*warehouse.database(args.database).unused_folders(), sep="\n")
        case "catch-up":
            catch_up(warehouse, args.spec, after=args.after, skip=args.skip)
        case "withdraw":
            withdraw_load(warehouse, args.spec, args.run_date, skip=args.skip)
        case "restore":
            get_live_table(warehouse, args.spec).restore(args.before)
        case "check":
            return _report_findings(
                check(warehouse, args.spec, args.run_date), "problems"
            )
        case "reconcile":
            left_df, right_df = (
                warehouse.database(database).read(table)
                for database, table in args.tables
            )
            return _report_findings(
                reconcile(left_df, right_df), "rows in only one table"
            )
        case "run":
            result_df = _run_job(warehouse, args.job, args.data_dir)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(truncate=60)
    return 0


def _run_job(warehouse: Warehouse, name: str, data_dir: str) -> DataFrame:
    """Run an account or staff job, storing its data under the warehouse root if one is set."""
    job = discover_jobs()[name]
    storage_kwargs = (
        {"warehouse": warehouse, "folder": f"{warehouse.root}/{name}"}
        if warehouse.root
        else {}
    )
    accepted_params = storage_kwargs.keys() & inspect.signature(job).parameters.keys()
    return job(
        warehouse.spark,
        data_dir,
        **{param: storage_kwargs[param] for param in accepted_params},
    )


def _report_findings(findings_df: DataFrame, label: str) -> int:
    findings_df = materialize(findings_df)
    if count := findings_df.count():
        findings_df.show(truncate=False)
    print(f"{count} {label}")
    return 3 if count else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dimhist", description="Keep slowly changing dimensions on Spark."
    )
    parser.add_argument(
        "--root", help="folder under which missing databases are created"
    )
    parser.add_argument(
        "--prefix", default="", help="text put before every database name"
    )
    parser.add_argument(
        "--attach",
        action="append",
        default=[],
        type=_parse_table_attachment,
        metavar="DB.TABLE=PATH",
        help="name Parquet files as a table, unless the catalog has that table",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_date_type = _as_argument_type(to_run_date)
    spec_type = _as_argument_type(LoadSpec.from_file)

    def add_spec_command(
        name: str, help_text: str, with_run_date: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        if with_run_date:
            subparser.add_argument("run_date", type=run_date_type, help="M/d/yyyy")
        subparser.add_argument("spec", type=spec_type, help="JSON load spec file")
        return subparser

    load_parser = add_spec_command(
        "load", "merge one snapshot and write the output table"
    )
    load_parser.add_argument(
        "--publish",
        action="store_true",
        help="also put the result live, keeping a backup",
    )
    first_load_parser = add_spec_command(
        "first-load", "start a dimension from one snapshot"
    )
    publish_parser = add_spec_command(
        "publish", "put the output table of a load live, keeping a backup"
    )
    for subparser in (load_parser, first_load_parser):
        subparser.add_argument(
            "--files", type=_parse_positive_int, help="number of files to write"
        )
    for subparser in (load_parser, first_load_parser, publish_parser):
        subparser.add_argument(
            "--allow-empty", action="store_true", help="accept a snapshot without rows"
        )
    add_spec_command("check", "list what would corrupt a load")
    scheduled_parser = subparsers.add_parser(
        "scheduled-load", help="load and publish one date, and record it in the ledger"
    )
    scheduled_parser.add_argument("folder", help="the root folder of the databases")
    scheduled_parser.add_argument("run_date", type=run_date_type, help="M/d/yyyy")
    scheduled_parser.add_argument("spec", help="JSON load spec file")
    catch_up_parser = add_spec_command(
        "catch-up", "load and publish every date not loaded yet", with_run_date=False
    )
    catch_up_parser.add_argument(
        "--after",
        type=run_date_type,
        help="the last load, if the table does not record it",
    )
    for subparser in (
        catch_up_parser,
        add_spec_command("withdraw", "undo one load and load the later dates again"),
    ):
        subparser.add_argument(
            "--skip",
            type=run_date_type,
            action="append",
            default=[],
            help="a date to leave out",
        )
    restore_parser = add_spec_command(
        "restore", "go back to a backup and drop all later states", with_run_date=False
    )
    restore_parser.add_argument(
        "--before",
        type=run_date_type,
        help="the load to go back before; by default the first",
    )
    expire_parser = add_spec_command(
        "expire",
        "drop all backups but the earliest and the newest",
        with_run_date=False,
    )
    expire_parser.add_argument(
        "--keep",
        type=_parse_positive_int,
        default=2,
        help="how many of the newest to keep",
    )
    retire_parser = subparsers.add_parser(
        "retire", help="copy a database into another, verify the copies, and drop it"
    )
    retire_parser.add_argument("database")
    retire_parser.add_argument("archive")
    subparsers.add_parser(
        "unused", help="list a database's folders that no table needs"
    ).add_argument("database")

    reconcile_parser = subparsers.add_parser(
        "reconcile", help="list the rows that only one of two tables holds"
    )
    reconcile_parser.add_argument(
        "tables", nargs=2, type=_parse_table_name, metavar="DB.TABLE"
    )
    jobs = subparsers.add_parser(
        "run", help="run a job of the account or staff dimension"
    )
    jobs = jobs.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        subparser = jobs.add_parser(name, help=(job.__doc__ or "").partition("\n")[0])
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="new folder for the result; by default some rows are shown"
        )
    return parser


def _as_argument_type(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap ``parse`` so that ``argparse`` reports the library's error message before Spark starts."""

    def parse_argument(text: str) -> Any:
        try:
            return parse(text)
        except DimensionError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_argument


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def _parse_table_name(text: str) -> tuple[str, str]:
    database, _, table = text.partition(".")
    if not database or not table:
        raise argparse.ArgumentTypeError(f"{text!r} is not written DB.TABLE")
    return database, table


def _parse_table_attachment(text: str) -> tuple[tuple[str, str], str]:
    table, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"{text!r} is not written DB.TABLE=PATH")
    return _parse_table_name(table), path
