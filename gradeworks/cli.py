"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from gradeworks import pupils, queries
from gradeworks.errors import GradeworksError, InvalidReportError, QualityGateError
from gradeworks.operators.quality import DEFAULT_THRESHOLD
from gradeworks.plans import (
    cleaning,
    corrections,
    gold,
    kpis,
    loading,
    matching,
    open_schema,
    periods,
    quality,
    refresh,
    report,
    validation,
)
from gradeworks.plans.kpi_maintenance import SchoolAverages, backfill_daily_kpis
from gradeworks.session import build_session
from gradeworks.sources.csv_tables import read_csv
from gradeworks.sources.delimited import SEPARATOR
from gradeworks.sources.folders import check_csv_files
from gradeworks.sources.gold import read_gold, write_by_subject
from gradeworks.sources.landing import FILES_SCHEMA, Landing
from gradeworks.sources.parquet import read_parquet, run_sql, write_parquet
from gradeworks.sources.snapshots import TO_THE_MINUTE, current_run_ts
from gradeworks.storage import is_complete, join
from gradeworks.streaming import monitors
from gradeworks.streaming.corrections import GoldUpsert, TopPupils
from gradeworks.streaming.ingest import FileIngest
from gradeworks.streaming.job import read_stream

logger = logging.getLogger(__name__)

EXIT_ERROR = 1
# The job completed, but the data failed the quality gate or the report failed validation.
EXIT_REFUSED = 2

_STREAMING_JOBS = {
    "file-ingest": (FileIngest, FILES_SCHEMA),
    "routing": (monitors.CorrectionRouter, corrections.UPDATES_SCHEMA),
    "daily-verdicts": (monitors.DailyVerdicts, corrections.UPDATES_SCHEMA),
    "running-kpis": (monitors.RunningKpis, pupils.GRADEBOOK_SCHEMA),
    "repeated-keys": (monitors.RepeatedKeys, pupils.GRADEBOOK_SCHEMA),
    "gold-upsert": (GoldUpsert, corrections.UPDATES_SCHEMA),
    "top-pupils": (TopPupils, corrections.UPDATES_SCHEMA),
}
_OPTIONS = {
    "landing": {
        "required": True,
        "help": "the landing tables, delivery folders, or one delivery's folder or ZIP",
    },
    "gold": {
        "required": True,
        "help": "gold as a Parquet file, a folder tree, or the versions that upsert keeps",
    },
    "unified": {
        "required": True,
        "help": "a CSV file or folder, or with --parquet a table with a row_id",
    },
    "parquet": {"action": "store_true", "help": "the unified table is Parquet"},
    "files": {
        "required": True,
        "help": "a CSV file, or a folder with CSV files at any depth",
    },
    "separator": {
        "default": SEPARATOR,
        "help": "the ASCII character between fields (default: %(default)s)",
    },
    "subject": {
        "required": True,
        "choices": pupils.SUBJECTS,
        "help": "the subject to replace",
    },
    "rows": {"required": True, "help": "Parquet table of the subject's new rows"},
    "csv": {
        "action": "store_true",
        "help": "write the failing rows and the run log as CSV",
    },
    "buckets": {
        "type": int,
        "help": "parts into which the job cuts its stored table; keep it the same on restarts",
    },
    "math": {"required": True, "help": "Parquet table of the Math rows"},
    "portuguese": {"required": True, "help": "Parquet table of the Portuguese rows"},
    "updates": {"required": True, "help": "Parquet table of corrections"},
    "reports": {"required": True, "help": "folder of the saved reports"},
    "output": {"required": True, "help": "folder for the results"},
    "run-ts": {
        "help": "timestamp that names this run, such as 20250701_060000 (default: now)"
    },
    "uniqueness": {
        "action": "store_true",
        "help": "also fail every repeat of a student key",
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "greatest share of failing rows that passes",
    },
    "stop-on-fail": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "end in an error on FAIL",
    },
    "resume": {
        "action": "store_true",
        "help": "reuse a unified table that an earlier run finished",
    },
    "statement": {"required": True, "help": "Spark SQL over the view gold"},
    "name": {
        "required": True,
        "help": "a function of gradeworks.queries, such as box_stats",
    },
    "data": {"required": True, "help": "folder with one Parquet table per name"},
    "job": {"required": True, "choices": _STREAMING_JOBS, "help": "the streaming job"},
    "source": {"required": True, "help": "folder in which Parquet files arrive"},
    "initial-gold": {
        "help": "the gold table that gold-upsert and top-pupils start from"
    },
    "every": {
        "help": "keep running with this interval, such as '1 minute' (default: catch up and stop)"
    },
}


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each delivery from its first usable source into one CSV table."""
    loading.load_unified(Landing.open(spark, args.landing), args.output)


def _build_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the typed gold table from the raw files."""
    gold.build_gold(Landing.open(spark, args.landing), args.output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean a unified table and add the derived features."""
    if args.parquet:
        return cleaning.clean_table(
            read_parquet(spark, args.unified), args.output
        ).counts
    if is_complete(spark, args.unified):
        unified_df = read_csv(spark, args.unified, loading.UNIFIED_SCHEMA)
        if "delivery_id" in unified_df.columns:
            return refresh.clean_unified_table(unified_df, args.output).counts
    return cleaning.clean_csv_files(spark, args.unified, args.output).counts


def _ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Union CSV files with arbitrary schemas into one typed Parquet table and report its schema."""
    columns_df = open_schema.ingest_files(
        check_csv_files(spark, args.files, args.separator), "file_path", args.output
    )
    return dict(
        columns_df.orderBy("column_no").select("column_name", "column_type").collect()
    )


def _load_and_clean(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load the raw files and clean the resulting table."""
    return refresh.load_and_clean(
        Landing.open(spark, args.landing), args.output, args.resume
    ).counts


def _export_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the three KPI tables as CSV."""
    kpis.export_kpis(
        read_gold(spark, args.gold),
        args.output,
        args.run_ts or current_run_ts(TO_THE_MINUTE),
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the daily report as CSV."""
    report.publish_report(
        read_gold(spark, args.gold), args.reports, args.run_ts or current_run_ts()
    )


def _validate_report(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Validate the latest saved report."""
    return validation.require_valid(
        validation.validate_latest_saved_report(spark, args.reports)
    )


def _check_quality(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run quality checks on the gold table, quarantine failing rows and log the result."""
    gold_df = read_gold(spark, args.gold)
    run_ts = args.run_ts or current_run_ts()
    result = quality.run_quality_checks(
        gold_df, args.output, run_ts, args.uniqueness, args.threshold, as_csv=args.csv
    )
    return {**result.log_row.first().asDict(), "rule_failures": result.rule_failures}


def _gate_schools(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Publish valid rows from schools that pass the quality gate, and quarantine the rest."""
    verdicts_df = quality.gate_schools(
        read_gold(spark, args.gold), args.output, args.threshold
    ).verdicts
    return dict(verdicts_df.groupBy("status").count().collect())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the gold table, publish the report and apply the quality gate as one restartable job."""
    landing = Landing.open(spark, args.landing)
    run_ts = args.run_ts or current_run_ts()
    return asdict(
        refresh.run_gated_refresh(
            landing, args.output, run_ts, args.uniqueness, args.stop_on_fail
        )
    )


def _match(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Match pupils who take both subjects and save them as the Parquet table 'pairs'."""
    pairs_df = matching.match_students(
        read_parquet(spark, args.math), read_parquet(spark, args.portuguese)
    )
    return {"pairs": write_parquet(pairs_df, join(args.output, "pairs")).count()}


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert corrections into a new version of the gold table."""
    gold_df = read_gold(spark, args.gold)
    updates_df = read_parquet(spark, args.updates)
    withdrawn_df = corrections.read_withdrawn_rows(spark, args.gold)
    corrections.upsert_gold(
        gold_df, updates_df, args.output, args.run_ts or current_run_ts(), withdrawn_df
    )


def _close_period(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge corrections since the last period close into the gold table, then publish, validate and check quality."""
    gold_df = read_gold(spark, args.gold)
    updates_df = read_parquet(spark, args.updates)
    return asdict(
        periods.close_period(
            gold_df, updates_df, args.output, args.run_ts or current_run_ts()
        )
    )


def _partition_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the gold table to the 'gold' directory, partitioned by subject."""
    write_by_subject(read_gold(spark, args.gold), gold.gold_path(args.output))


def _reload_subject(spark: SparkSession, args: argparse.Namespace) -> dict | None:
    """Overwrite one subject partition, then run the report and quality checks on the full gold table."""
    subject_df = read_parquet(spark, args.rows)
    run_ts = args.run_ts or current_run_ts()
    result = periods.reload_subject(
        args.gold, args.subject, subject_df, args.output, run_ts
    )
    return result and result.log_row.first().asDict()


def _refresh_averages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of corrections into the stored school averages, initialising them from gold if needed."""
    gold_df = read_gold(spark, args.gold)
    averages = SchoolAverages(spark, args.output)
    averages.initialise(gold_df)
    averages.apply(gold_df, read_parquet(spark, args.updates))
    write_parquet(averages.read(), join(args.output, "averages"))


def _backfill_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill end-of-day subject KPIs for every day that has a correction."""
    backfill_daily_kpis(
        read_gold(spark, args.gold), read_parquet(spark, args.updates), args.output
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the gold table and save the output as the Parquet table 'result'."""
    write_parquet(
        run_sql(read_gold(spark, args.gold), args.statement),
        join(args.output, "result"),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query and save the result as a Parquet table named after the query."""
    query = get_builtin_queries().get(args.name)
    if query is None:
        raise GradeworksError(
            f"There is no query named {args.name}; the command list-queries shows all."
        )
    write_parquet(query(spark, args.data), join(args.output, args.name))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_class, schema = _STREAMING_JOBS[args.job]
    inputs = [read_stream(spark, args.source, schema)]
    if job_class in (GoldUpsert, TopPupils):
        if not args.initial_gold:
            raise GradeworksError(f"The job {args.job} needs --initial-gold.")
        inputs.insert(0, read_gold(spark, args.initial_gold))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job_class(*inputs, args.output, args.buckets).start(**trigger).awaitTermination()


_COMMANDS = {
    "load": (_load, "landing output"),
    "build-gold": (_build_gold, "landing output"),
    "clean": (_clean, "unified parquet output"),
    "ingest": (_ingest, "files separator output"),
    "load-and-clean": (_load_and_clean, "landing output resume"),
    "export-kpis": (_export_kpis, "gold output run-ts"),
    "report": (_report, "gold reports run-ts"),
    "validate-report": (_validate_report, "reports"),
    "check-quality": (_check_quality, "gold output run-ts uniqueness threshold csv"),
    "gate-schools": (_gate_schools, "gold output threshold"),
    "refresh": (_refresh, "landing output run-ts uniqueness stop-on-fail"),
    "match": (_match, "math portuguese output"),
    "upsert": (_upsert, "gold updates output run-ts"),
    "close-period": (_close_period, "gold updates output run-ts"),
    "partition-gold": (_partition_gold, "gold output"),
    "reload-subject": (_reload_subject, "gold subject rows output run-ts"),
    "refresh-averages": (_refresh_averages, "gold updates output"),
    "backfill-kpis": (_backfill_kpis, "gold updates output"),
    "sql": (_sql, "gold statement output"),
    "query": (_query, "name data output"),
    "stream": (_stream, "job source initial-gold output every buckets"),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``gradeworks.queries`` that take ``data_dir``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public_api = function.__module__ == module.name and not name.startswith(
                "_"
            )
            if is_public_api and "data_dir" in inspect.signature(function).parameters:
                queries_by_name[name] = function
    return queries_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradeworks", description="Jobs on pupil grades, run on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser(
        "list-queries", help="Show the ready-made queries and what each returns."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its summary as JSON if it has one, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list-queries":
        print(
            json.dumps(
                {name: query.__doc__ for name, query in get_builtin_queries().items()},
                indent=2,
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gradeworks").setLevel(logging.INFO)
    try:
        summary = args.run(
            SparkSession.getActiveSession()
            or build_session(f"gradeworks {args.command}"),
            args,
        )
    except GradeworksError as error:
        logger.error("%s", error)
        return (
            EXIT_REFUSED
            if isinstance(error, (QualityGateError, InvalidReportError))
            else EXIT_ERROR
        )
    if summary is not None:
        print(json.dumps(summary))
    return 0
