"""Command-line interface with one subcommand per job, for manual or scheduled runs.

A failed command raises an exception, so the process exits with a non-zero status and downstream tasks are skipped.
"""

import datetime as dt
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pulselake.governance.masks import mask_for_groups, read_masked_table
from pulselake.governance.policy import SENSITIVITIES
from pulselake.governance.sql_access import run_masked_query
from pulselake.governance.tags import redact, get_column_tags
from pulselake.jobs.bronze import (
    FEEDS_BY_TABLE,
    audit_bronze,
    merge_relayed,
    run_bronze,
)
from pulselake.jobs.erasure import ERASURE_KEY_BY_TABLE, erase_users
from pulselake.jobs.export import export_gym_summary
from pulselake.jobs.production import (
    batch_job_lease,
    run_compaction,
    run_gold_refresh,
    run_landing_to_gold,
    run_summary_refresh,
    run_with_streamed_users,
)
from pulselake.jobs.pseudonymous_copy import TABLES_TO_COPY, copy_with_pseudonyms
from pulselake.jobs.setup import ensure_set_up, list_database_objects, set_up
from pulselake.jobs.silver_gold import REBUILT_TABLES, rebuild_heart_rate
from pulselake.plans.profiles import get_deleted_users, profile_changes
from pulselake.quality.audits import audit_landing, audit_tables
from pulselake.quality.expectations import check_counts, build_delivery_checks
from pulselake.quality.lineage import build_reconciliation_report, diagnose_lineage
from pulselake.queries.index import (
    discover_queries,
    parse_date_arguments,
    get_date_parameters,
)
from pulselake.session import build_session
from pulselake.settings import Settings
from pulselake.sources.snapshot import read_stored_feeds
from pulselake.storage.compaction import TARGET_FILE_BYTES
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import (
    CORE_TABLES,
    GYM_SUMMARY_VIEW,
    HEART_RATE,
    MESSAGES_BZ,
    USERS,
    WORKOUT_BPM_SUMMARY,
    WORKOUT_REJECTS,
)
from pulselake.streaming.base import POLL_INTERVAL
from pulselake.streaming.pipeline import STREAM_BY_TABLE, run_streams

_CORE_TABLES_BY_NAME = {spec.name: spec for spec in CORE_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print any rows it returns."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pulselake").setLevel(logging.INFO)
    result_df = args.run(args)
    if result_df is not None:
        result_df.show(args.rows, truncate=False)


def _get_spark_session(args: Namespace) -> SparkSession:
    overrides = dict(pair.split("=", 1) for pair in args.conf)
    return SparkSession.getActiveSession() or build_session(args.master, overrides)


def _lakehouse(args: Namespace) -> Lakehouse:
    setting_names = ("root", "env", "catalog", "database", "shard_ids", "shard_days")
    try:
        settings = Settings.from_environment(
            **{name: getattr(args, name) for name in setting_names}
        )
    except ValueError as error:
        raise SystemExit(f"pulselake: {error}") from None
    return Lakehouse(_get_spark_session(args), settings)


def _init_lakehouse(args: Namespace) -> Lakehouse:
    lakehouse = _lakehouse(args)
    ensure_set_up(lakehouse)
    return lakehouse


def _setup(args: Namespace) -> DataFrame:
    """Create the database, tables, masks and tags if they do not exist, and list the database objects."""
    lakehouse = _lakehouse(args)
    set_up(lakehouse)
    return list_database_objects(lakehouse)


def _bronze(args: Namespace) -> DataFrame:
    """Overwrite the three Bronze tables from the landing files."""
    lakehouse = _lakehouse(args)
    with batch_job_lease(lakehouse, *FEEDS_BY_TABLE):
        audit_df = run_bronze(lakehouse, args.landing)
        if args.expect_sets:
            check_counts(
                lakehouse.read, build_delivery_checks(args.expect_sets), fail=True
            )
    return audit_df


def _silver_gold(args: Namespace) -> DataFrame:
    """Rebuild the Silver tables and both Gold outputs from Bronze, skipping tables maintained by streams."""
    return run_gold_refresh(_lakehouse(args), args.as_of, args.landing)


def _pipeline(args: Namespace) -> DataFrame:
    """Load Bronze, then rebuild Silver and Gold, resuming an interrupted run if there is one."""
    run_pipeline = run_with_streamed_users if args.stream_users else run_landing_to_gold
    return run_pipeline(_lakehouse(args), args.landing, args.as_of)


def _heart_rate(args: Namespace) -> DataFrame:
    """Rebuild the table of all heart-rate readings from Bronze."""
    lakehouse = _init_lakehouse(args)
    with batch_job_lease(lakehouse, HEART_RATE.name):
        rebuild_heart_rate(lakehouse, lakehouse.read(MESSAGES_BZ.name))
    return audit_tables(lakehouse, [HEART_RATE.name])


def _stream(args: Namespace) -> DataFrame:
    """Stream new files into Bronze and incrementally update the selected downstream tables."""
    lakehouse = _lakehouse(args)
    run_streams(lakehouse, args.landing, args.tables, args.continuous, args.interval)
    return (
        audit_tables(lakehouse, args.tables) if args.tables else audit_bronze(lakehouse)
    )


def _refresh(args: Namespace) -> DataFrame:
    """Refresh the session summary with the data streamed into Bronze."""
    lakehouse = _init_lakehouse(args)
    run_summary_refresh(lakehouse, args.as_of)
    return audit_tables(lakehouse, [WORKOUT_BPM_SUMMARY.name])


def _erase(args: Namespace) -> DataFrame:
    """Erase users with deleted profiles from the Silver tables."""
    lakehouse = _init_lakehouse(args)
    with batch_job_lease(
        lakehouse, *(spec.name for spec in (USERS, *ERASURE_KEY_BY_TABLE))
    ):
        return erase_users(
            lakehouse,
            get_deleted_users(profile_changes(lakehouse.read(MESSAGES_BZ.name))),
        )


def _merge_relayed(args: Namespace) -> DataFrame:
    """Merge messages relayed by phone gateways into Bronze, skipping those that already exist."""
    lakehouse = _init_lakehouse(args)
    with batch_job_lease(lakehouse, MESSAGES_BZ.name):
        return (
            merge_relayed(lakehouse, lakehouse.spark.read.parquet(*args.paths))
            .groupBy("topic")
            .count()
        )


def _compact(args: Namespace) -> DataFrame:
    """Compact the small files in a table's partitions."""
    lakehouse = _init_lakehouse(args)
    run_compaction(lakehouse, _CORE_TABLES_BY_NAME[args.name], args.target_mib * 2**20)
    return audit_tables(lakehouse, [args.name])


def _test_copy(args: Namespace) -> DataFrame:
    """Populate another environment with Silver and Gold data pseudonymised using PULSELAKE_SECRET."""
    source = _init_lakehouse(args)
    target = Lakehouse(
        source.spark,
        replace(source.settings, env=args.to_env, database=args.to_database),
    )
    if target.settings.namespace.lower() == source.settings.namespace.lower():
        raise SystemExit("pulselake: the copy needs a database of its own")
    with batch_job_lease(source), batch_job_lease(target, *REBUILT_TABLES):
        silver_tables = {spec: source.read(spec.name) for spec in TABLES_TO_COPY}
        copy_with_pseudonyms(
            silver_tables, target, os.environ.get("PULSELAKE_SECRET", "")
        )
    return audit_tables(target, [WORKOUT_BPM_SUMMARY.name, GYM_SUMMARY_VIEW])


def _diagnose(args: Namespace) -> DataFrame:
    """Reconcile file and row counts from the landing directory to Gold, and report where data has stalled."""
    lakehouse = _init_lakehouse(args)
    reconciliation_df = build_reconciliation_report(lakehouse, args.landing)
    audit_landing(lakehouse.spark, args.landing).show(truncate=False)
    reconciliation_df.show(truncate=False)
    return diagnose_lineage(reconciliation_df)


def _show(args: Namespace) -> DataFrame:
    """Print a table or view, masked for the given groups and redacted for the given clearance."""
    lakehouse = _init_lakehouse(args)
    for spec in (
        WORKOUT_REJECTS,
        *(stream.target for stream in STREAM_BY_TABLE.values()),
    ):
        if spec.name == args.name:
            lakehouse.table(spec)
    return redact(
        read_masked_table(lakehouse, args.name, args.groups),
        get_column_tags(lakehouse, args.name),
        args.clearance,
    )


def _export(args: Namespace) -> None:
    """Export the gym summary to a new directory, globally sorted and masked for the given groups."""
    export_gym_summary(
        read_masked_table(_init_lakehouse(args), GYM_SUMMARY_VIEW, args.groups),
        args.folder,
    )


def _query(args: Namespace) -> DataFrame | None:
    """Run a query on the stored Bronze tables or a snapshot directory, masking the result for the given groups."""
    query = discover_queries()[args.name]
    date_kwargs = (
        {"as_of_date": args.as_of} if "as_of_date" in get_date_parameters(query) else {}
    )
    date_kwargs |= parse_date_arguments(query, args.set)
    result_df = query(
        _get_spark_session(args),
        args.snapshot or read_stored_feeds(_init_lakehouse(args)),
        **date_kwargs,
    )
    return _output_result(mask_for_groups(result_df, args.groups), args)


def _sql(args: Namespace) -> DataFrame | None:
    """Run a SQL query on the stored tables, with every read masked for the given groups."""
    return _output_result(
        run_masked_query(_init_lakehouse(args), args.statement, args.groups), args
    )


def _output_result(result_df: DataFrame, args: Namespace) -> DataFrame | None:
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return None


def _queries(_args: Namespace) -> None:
    """List the available queries and their date parameters."""
    for name, query in discover_queries().items():
        date_options = "".join(
            f" [{param}={default:%F}]"
            for param, default in get_date_parameters(query).items()
            if param != "as_of_date"
        )
        print(f"{name:34}{query.__doc__}{date_options}")


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_argument = parser.add_argument_group("lakehouse and session").add_argument
    add_argument(
        "--root", help="shared folder of the lakehouse (default: PULSELAKE_ROOT)"
    )
    add_argument(
        "--env",
        help="environment, such as test or prod (default: PULSELAKE_ENV, else dev)",
    )
    add_argument(
        "--catalog",
        help="Spark catalog (default: PULSELAKE_CATALOG, else spark_catalog)",
    )
    add_argument(
        "--database",
        help="database (default: PULSELAKE_DATABASE, else wristband_<env>)",
    )
    add_argument(
        "--shard-ids", type=int, help="ids in a shard of a table that is sharded by id"
    )
    add_argument(
        "--shard-days",
        type=int,
        help="days in a shard of a table that is sharded by time",
    )
    add_argument("--master", help="Spark master, unless spark-submit sets it")
    add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting that beats the defaults",
    )
    add_argument("--rows", type=int, default=50, help="most rows to print")
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pulselake",
        description="Bronze, Silver and Gold tables for wristband telemetry.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_parser = _build_common_parser()

    def add_command(
        name: str,
        handler: Callable[[Namespace], DataFrame | None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    landing, as_of, groups, output = (ArgumentParser(add_help=False) for _ in range(4))
    landing.add_argument(
        "--landing", required=True, help="folder into which the feeds are delivered"
    )
    today = dt.datetime.now(dt.UTC).date()
    as_of.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        default=today,
        help="day of the ages (default: today)",
    )
    groups.add_argument(
        "--groups",
        nargs="+",
        default=[],
        help="groups of the reader (default: none, so masked)",
    )
    output.add_argument(
        "--output",
        help="folder to create for the result as Parquet, instead of printing it",
    )

    add_command("setup", _setup)
    bronze = add_command("bronze", _bronze, landing)
    bronze.add_argument(
        "--expect-sets",
        type=int,
        choices=(1, 2),
        help="fail unless this many standard sets landed",
    )
    silver_gold = add_command("silver-gold", _silver_gold, as_of)
    silver_gold.add_argument(
        "--landing",
        help="folder with the calendar files (default: keep the stored calendar)",
    )
    pipeline = add_command("pipeline", _pipeline, landing, as_of)
    pipeline.add_argument(
        "--stream-users",
        action="store_true",
        help="only insert new users, never change known ones",
    )
    add_command("heart-rate", _heart_rate)
    stream = add_command("stream", _stream, landing)
    stream.add_argument(
        "--tables",
        nargs="+",
        choices=STREAM_BY_TABLE,
        default=[],
        help="tables to keep besides Bronze",
    )
    stream.add_argument(
        "--continuous", action="store_true", help="keep looking for new files, for ever"
    )
    stream.add_argument(
        "--interval",
        default=POLL_INTERVAL,
        help="how often to look (default: %(default)s)",
    )
    add_command("refresh", _refresh, as_of)
    add_command("erase", _erase)
    relayed = add_command("merge-relayed", _merge_relayed)
    relayed.add_argument(
        "paths", nargs="+", help="Parquet files or folders of the gateways' messages"
    )
    compact = add_command("compact", _compact)
    compact.add_argument(
        "name", choices=_CORE_TABLES_BY_NAME, metavar="name", help="table"
    )
    compact.add_argument(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="size of the new files",
    )
    test_copy = add_command("test-copy", _test_copy)
    test_copy.add_argument(
        "--to-env",
        default="test",
        help="environment of the copy (default: %(default)s)",
    )
    test_copy.add_argument(
        "--to-database", default="", help="its database (default: wristband_<env>)"
    )
    add_command("diagnose", _diagnose, landing)
    show = add_command("show", _show, groups)
    show.add_argument("name", help="table or view")
    show.add_argument(
        "--clearance",
        choices=SENSITIVITIES,
        default="high",
        help="hide more sensitive columns",
    )
    export = add_command("export", _export, groups)
    export.add_argument("folder", help="folder to create")
    query = add_command("query", _query, as_of, groups, output)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    query.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=DATE",
        help="dates such as cut=2024-05-01",
    )
    query.add_argument(
        "--snapshot", help="folder of exported feeds to read instead of the lakehouse"
    )
    add_command("sql", _sql, groups, output).add_argument(
        "statement", help="one SELECT over the tables' plain names"
    )
    add_command("queries", _queries)
    return parser
