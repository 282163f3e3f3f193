"""Command-line interface. Run ``rosterflow <command> --help`` to list a command's options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from rosterflow.audits import data_tests
from rosterflow.audits.jobs import run_data_tests
from rosterflow.operators.report_calendar import standard_calendar
from rosterflow.plans.build import full_build, synchronise, update_build
from rosterflow.plans.inspection import audit_build, check_control_totals
from rosterflow.plans.loading import load_folder, load_new_files
from rosterflow.plans.output import Output
from rosterflow.registry import JOBS
from rosterflow.session import start_session
from rosterflow.sources.inbox import Inbox
from rosterflow.sources.inputs import Source, SourceError
from rosterflow.sources.scratch import checkpoint
from rosterflow.sources.tables import Table

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 30
# Jobs that return error-severity findings instead of raising, mapped to the predicate that selects those rows.
_JOB_ERROR_FILTERS = {
    "run_data_tests": "status = 'error'",
    "audit_unplaced_deliveries": "true",
}


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    return Source(spark, args.input, dict(args.table))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _get_severities(args: argparse.Namespace) -> dict[str, str]:
    return data_tests.resolve_severities(args.severity, dict(args.test_severity))


def _get_published_output(
    spark: SparkSession, args: argparse.Namespace
) -> Output | None:
    return Output(spark, args.published, args.prefix) if args.published else None


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    if not args.watch:
        _show(
            load_folder(spark, args.inbox, args.output)
            .groupBy("table_name", "status")
            .count()
        )
    while args.watch:
        if file_count := load_new_files(spark, args.inbox, args.output):
            log.info("Took up %d new or changed files", file_count)
        sleep(args.interval)


def _cmd_calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    calendar_df = standard_calendar(spark, args.first_year, args.last_year)
    _show(Table(spark, f"{args.output}/report_calendar").replace(calendar_df).read())


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _build_source(spark, args)
    strict = not args.lenient
    _show(
        full_build(
            spark,
            source,
            args.output,
            args.prefix,
            args.severity,
            dict(args.test_severity),
            strict,
        )
    )


def _cmd_update(spark: SparkSession, args: argparse.Namespace) -> None:
    output = Output(spark, args.output, args.prefix)
    inbox = Inbox.from_folder(spark, args.inbox)
    _show(
        update_build(
            output,
            _build_source(spark, args),
            inbox,
            _get_severities(args),
            strict=not args.lenient,
        )
    )


def _cmd_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    output = Output(spark, args.output, args.prefix)
    _show(
        synchronise(
            output,
            _build_source(spark, args),
            _get_severities(args),
            strict=not args.lenient,
            verify=args.verify,
        )
    )


def _cmd_test(spark: SparkSession, args: argparse.Namespace) -> None:
    results_df = checkpoint(
        run_data_tests(
            spark,
            _build_source(spark, args),
            _get_severities(args),
            _get_published_output(spark, args),
        )
    )
    _show(results_df)
    data_tests.raise_on_error(results_df)


def _cmd_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    inbox = Inbox.from_folder(spark, args.inbox) if args.inbox else None
    _show(
        audit_build(
            _get_published_output(spark, args),
            _build_source(spark, args),
            inbox,
            args.severity,
        ).orderBy("passed")
    )


def _cmd_balance(spark: SparkSession, args: argparse.Namespace) -> None:
    control_dfs = map(spark.read.parquet, [args.settlement_totals, args.month_sources])
    checks_df = check_control_totals(
        _get_published_output(spark, args), *control_dfs, args.severity
    )
    _show(checks_df.groupBy("check_name", "status").count())


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    writes_output = "output" in job_params
    cli_options = (
        {"output": args.output, "prefix": args.prefix}
        if writes_output
        else {"published": _get_published_output(spark, args)}
    )
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if job_kwargs.keys() - job_params.keys() or (writes_output and args.published):
        raise SourceError(f"Job {args.job} does not take these options")
    result_df = job(spark, _build_source(spark, args), **job_kwargs)
    if args.output and not writes_output:
        result_df = Output(spark, args.output, args.prefix).publish(args.job, result_df)
    elif args.job in _JOB_ERROR_FILTERS:
        result_df = checkpoint(result_df)
    _show(result_df)
    if args.job in _JOB_ERROR_FILTERS and (
        error_count := result_df.filter(_JOB_ERROR_FILTERS[args.job]).count()
    ):
        raise data_tests.DataTestFailure(
            f"Job {args.job} has {error_count} findings of severity error"
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "--input", required=True, help="folder of input tables, or catalog:<namespace>"
    )
    input_options.add_argument(
        "--table",
        metavar="TABLE=NAME",
        help="the stored name of an input table",
        **key_value_kwargs,
    )
    prefix_options = argparse.ArgumentParser(add_help=False)
    prefix_options.add_argument("--prefix", help="of the published namespaces")
    severity_options = argparse.ArgumentParser(add_help=False, parents=[prefix_options])
    severity_options.add_argument(
        "--severity",
        choices=data_tests.SEVERITIES,
        default="error",
        help="of all findings",
    )
    test_options = argparse.ArgumentParser(add_help=False, parents=[severity_options])
    test_options.add_argument(
        "--test-severity",
        metavar="TEST=SEVERITY",
        help="of one data test",
        **key_value_kwargs,
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="folder to publish tables in"
    )

    parser = argparse.ArgumentParser(
        prog="rosterflow", description="Reconcile roster reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    load = add_command(
        "load",
        _cmd_load,
        "load delivered CSV files into the raw tables",
        output_options,
    )
    load.add_argument("--inbox", required=True, help="folder tree of delivered files")
    load.add_argument(
        "--watch", action="store_true", help="keep loading files as they appear"
    )
    load.add_argument(
        "--interval",
        type=float,
        default=10,
        help="seconds between two looks at a watched inbox",
    )
    calendar = add_command(
        "calendar",
        _cmd_calendar,
        "put the standard report calendar beside the raw tables",
        output_options,
    )
    calendar.add_argument("first_year", type=int)
    calendar.add_argument("last_year", type=int)
    build = add_command(
        "build",
        _build,
        "publish and test all views and tables",
        input_options,
        output_options,
        test_options,
    )
    update = add_command(
        "update",
        _cmd_update,
        "merge delivered CSV files into a published build",
        input_options,
        output_options,
        test_options,
    )
    update.add_argument("--inbox", required=True, help="folder tree of delivered files")
    sync = add_command(
        "sync",
        _cmd_sync,
        "make a published build true to its changed sources",
        input_options,
        output_options,
        test_options,
    )
    sync.add_argument(
        "--verify",
        action="store_true",
        help="read all stored files, whatever their size and time",
    )
    for command_parser in (build, update, sync):
        command_parser.add_argument(
            "--lenient", action="store_true", help="take unreadable numbers as null"
        )
    test = add_command(
        "test",
        _cmd_test,
        "run the data tests without publishing",
        input_options,
        test_options,
    )
    audit = add_command(
        "audit",
        _cmd_audit,
        "compare a published build with its sources, row by row",
        input_options,
        severity_options,
    )
    audit.add_argument(
        "--inbox", help="folder tree of files that the build should reflect as well"
    )
    balance = add_command(
        "balance",
        _cmd_balance,
        "check a published build against your own control totals",
        severity_options,
    )
    balance.add_argument(
        "settlement_totals",
        help="Parquet with delivery_id, row_count and is_latest_delivery",
    )
    balance.add_argument(
        "month_sources", help="Parquet with aco_id, enroll_month and delivery_id"
    )
    run = add_command("run", _cmd_run, "run one job", input_options, prefix_options)
    for audit_parser, required in [
        (test, False),
        (run, False),
        (audit, True),
        (balance, True),
    ]:
        audit_parser.add_argument(
            "--published",
            required=required,
            help="output folder whose stored tables are audited",
        )
    run.add_argument("job", choices=JOBS, metavar="JOB", help="one of: %(choices)s")
    run.add_argument("--output", help="folder to publish the result in")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 1 if an input is invalid or a data test fails, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    try:
        args.action(start_session(), args)
    except (SourceError, FileNotFoundError, data_tests.DataTestFailure) as exc:
        log.error("%s", exc)
        return 1
    return 0
