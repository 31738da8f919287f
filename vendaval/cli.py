"""The command line: the whole batch, each stage alone, checks, exports and ad-hoc SQL."""

from __future__ import annotations

import argparse
import csv
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vendaval import schemas
from vendaval.operators import quality
from vendaval.operators.audit import star_constraints
from vendaval.plans.dashboard import load_dashboard
from vendaval.plans.etl import Workspace, resume_etl, run_etl
from vendaval.plans.extract import SOURCES, Inputs, extract, read_raw
from vendaval.plans.load import load
from vendaval.plans.quality import audit_warehouse, report_quality
from vendaval.plans.repair import repair
from vendaval.plans.transform import transform
from vendaval.profiling.profile import profile_table
from vendaval.runtime import clock, files
from vendaval.runtime.session import session_builder
from vendaval.sources import csv_feeds, dataset, reports
from vendaval.sources.csv_files import read_csv
from vendaval.sources.database import URL_SETTING, Database
from vendaval.sources.table_folder import TableFolder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vendaval").setLevel(logging.INFO)
    return arguments.command(spark or session_builder().getOrCreate(), arguments) or 0


def _run(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform, report, load and publish."""
    facts = run_etl(
        _create_workspace(spark, args),
        _build_inputs(spark, args),
        args.source,
        reset=args.reset,
    )
    print(f"Loaded {facts} sales")


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Finish a run that stopped while loading."""
    print(f"Loaded {resume_etl(_create_workspace(spark, args))} sales")


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Read both feeds and save them raw."""
    raw = None if args.no_save else _create_workspace(spark, args).raw
    inputs = _build_inputs(spark, args)
    found = extract(spark, inputs, args.source, save_to=raw, batch_id=clock.batch_id())
    for feed, rows in found.feeds._asdict().items():
        print(f"Extracted {rows.count()} {feed}")


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean the saved raw feeds and build the star."""
    workspace = _create_workspace(spark, args)
    result = transform(
        read_raw(workspace.raw), workspace.processed, workspace.quality_dir
    )
    print(f"Rows removed: {result.removed}")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the saved raw and processed tables into the warehouse."""
    workspace = _create_workspace(spark, args)
    raw = read_raw(workspace.raw)
    print(
        f"Loaded {load(workspace.warehouse, raw, workspace.processed, reset=args.reset)} sales"
    )


def _quality(spark: SparkSession, args: Namespace) -> None:
    """Score the saved raw feeds before and after cleaning."""
    workspace = _create_workspace(spark, args)
    saved = workspace.processed if args.saved else None
    report_quality(read_raw(workspace.raw), workspace.quality_dir, saved)
    _print_rows(
        reports.compare_before_after(
            reports.read_latest_report(spark, workspace.quality_dir)
        )
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count the defects and the rows of the warehouse."""
    warehouse = _create_workspace(spark, args).warehouse
    _print_rows(audit_warehouse(warehouse))
    _print_rows(
        star_constraints(warehouse.star()).select(
            "tabela", "regra", "coluna", "violacoes"
        )
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the stored facts that the audit objects to."""
    print(f"Quarantined: {repair(_create_workspace(spark, args).warehouse)}")


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the landing figures and the lineage from the saved tables and the latest report."""
    workspace = _create_workspace(spark, args)
    database = Database.configured(spark)
    data = load_dashboard(
        spark, workspace.processed.path, database, None, workspace.quality_dir
    )
    _print_rows(data.landing_figures())
    _print_rows(data.lineage())


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query the warehouse's tables and published views by name."""
    result = _create_workspace(spark, args).warehouse.sql(args.statement)
    if args.to:
        TableFolder(spark, args.to, args.format).save({"result": result})
    else:
        _print_rows(result)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy the star to a folder or, without one, all tables to the configured database."""
    warehouse = _create_workspace(spark, args).warehouse
    if args.to:
        TableFolder(spark, args.to, args.format).save(warehouse.star()._asdict())
    elif database := Database.configured(spark):
        database.write_tables(
            spark, {name: warehouse[name].read() for name in schemas.WAREHOUSE}
        )
    else:
        raise SystemExit(f"Give --to, or set {URL_SETTING}")


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a CSV file or a Parquet table."""
    profile = profile_table(
        _read_table(spark, args.table), amounts=args.amounts, zoned=args.zoned
    )
    _print_rows(profile.report())
    _print_rows(profile.insights().select("mensagem"))


def _check(spark: SparkSession, args: Namespace) -> int:
    """Apply a JSON list of rules to a table; the exit status is 1 if any fails."""
    config = json.loads(files.HadoopFileSystem(spark, args.rules).read_text(args.rules))
    parents = {
        rule["parent"]: _read_table(spark, rule["parent"])
        for rule in config
        if "parent" in rule
    }
    rules = quality.rules_from_config(config, parents)
    results = sorted(quality.run_rules(_read_table(spark, args.table), rules).collect())
    for result in results:
        print(result.status, result.check_name, result.coluna, result.valor, sep="\t")
    return int(any(result.status == "FAIL" for result in results))


def _build_parser() -> argparse.ArgumentParser:
    workspace = argparse.ArgumentParser(add_help=False)
    workspace.add_argument(
        "workspace", help="folder of raw/, processed/, quality/ and warehouse/"
    )
    workspace.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument("--source", choices=SOURCES, default="auto")
    inputs.add_argument(
        "--csv-dir", help="folder with businesses.csv and transactions.csv"
    )
    inputs.add_argument("--api-url", help="address of the live API")
    inputs.add_argument(
        "--connections", type=int, default=Inputs.connections, help="per feed"
    )
    inputs.add_argument(
        "--drops-dir", help="folder with a numbered subfolder of files per drop"
    )
    inputs.add_argument("--pages", help="Parquet table of captured API pages")
    inputs.add_argument("--tables-dir", help="folder with the two raw_*.parquet feeds")

    reset = argparse.ArgumentParser(add_help=False)
    reset.add_argument(
        "--reset", action="store_true", help="start from an empty warehouse"
    )

    table = argparse.ArgumentParser(add_help=False)
    table.add_argument("table", help="a .csv file or a Parquet table")

    parser = argparse.ArgumentParser(prog="vendaval", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__[1:], help=command.__doc__, parents=shared
        )
        added.set_defaults(command=command)
        return added

    add(_run, workspace, inputs, reset)
    add(_resume, workspace)
    add(_extract, workspace, inputs).add_argument("--no-save", action="store_true")
    add(_transform, workspace)
    add(_load, workspace, reset)
    add(_quality, workspace).add_argument(
        "--saved",
        action="store_true",
        help="check the saved cleaned tables instead of cleaning",
    )
    add(_audit, workspace)
    add(_repair, workspace)
    add(_dashboard, workspace)
    sql = add(_sql, workspace)
    sql.add_argument("statement")
    sql.add_argument(
        "--to", help="folder in which to save the result instead of printing it"
    )
    add(_export, workspace).add_argument("--to", help="folder for the files")
    profile = add(_profile, table)
    profile.add_argument("--amounts", action="store_true", help="read R$ 1.480,50")
    profile.add_argument(
        "--zoned", action="store_true", help="read 2024-01-01T10:00:00.000Z"
    )
    add(_check, table).add_argument(
        "rules", help="JSON file; a rule's parent is a table's path"
    )
    return parser


def _create_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(spark, args.workspace, args.format)


def _build_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    return Inputs(
        csv_dir=args.csv_dir,
        api_url=args.api_url,
        files=args.drops_dir and csv_feeds.read_drop_folders(spark, args.drops_dir),
        pages=args.pages and spark.read.parquet(args.pages),
        tables=args.tables_dir and dataset.read_feeds(spark, args.tables_dir),
        connections=args.connections,
    )


def _is_csv(path: str) -> bool:
    return path.lower().rstrip("/").endswith(".csv")


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_csv(spark, path, order_column=None)
        if _is_csv(path)
        else spark.read.parquet(path)
    )


def _print_rows(rows: DataFrame) -> None:
    """Print every row in full as tab-separated values, fetching one partition at a time."""
    out = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    out.writerow(rows.columns)
    out.writerows(rows.toLocalIterator())
