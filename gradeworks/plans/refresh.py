"""Multi-stage jobs that can resume without rerunning completed stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gradeworks import pupils
from gradeworks.errors import GradeworksError, QualityGateError
from gradeworks.functions.columns import require_columns
from gradeworks.operators.quality import FAIL, require_non_empty
from gradeworks.plans.cleaning import CleaningResult, clean_table
from gradeworks.plans.gold import build_gold, gold_path
from gradeworks.plans.loading import UNIFIED_SCHEMA, load_unified, unified_path
from gradeworks.plans.quality import run_log_path, run_quality_checks
from gradeworks.plans.report import publish_report
from gradeworks.session import run_concurrently
from gradeworks.sources.csv_tables import read_csv
from gradeworks.sources.landing import Landing
from gradeworks.sources.parquet import read_parquet
from gradeworks.sources.snapshots import snapshot_path
from gradeworks.storage import is_complete, join

logger = logging.getLogger(__name__)

STAGE_RETRIES = 2
REFRESH_SCHEMA = (
    "run_ts string, deliveries bigint, gold_rows bigint, report_rows bigint, failed_rows bigint, "
    "dq_status string, report_path string, log_path string"
)


@dataclass(frozen=True)
class RefreshResult:
    """Counts, data quality status and output paths for one gated refresh."""

    run_ts: str
    deliveries: int
    gold_rows: int
    report_rows: int
    failed_rows: int
    dq_status: str
    report_path: str
    log_path: str


def run_gated_refresh(
    landing: Landing,
    output: str,
    run_ts: str,
    uniqueness: bool = False,
    stop_on_fail: bool = True,
    retry_delay_seconds: float = 10,
) -> RefreshResult:
    """Build the gold table, publish its report and apply the quality gate.

    The report is published before the gate and is kept even if the gate fails. Outputs are keyed by
    ``run_ts``, so a restart with the same timestamp reuses the completed gold table and leaves one report
    and one log row. Exceptions from the checks propagate; they are never retried or treated as a FAIL status.
    """
    spark = landing.files.sparkSession
    build_dir = snapshot_path(join(output, "builds"), run_ts)
    reports_dir = join(output, "reports")
    if not is_complete(spark, gold_path(build_dir)):
        _run_with_retries(
            "gold", lambda: build_gold(landing, build_dir).gold, retry_delay_seconds
        )
    gold = read_parquet(spark, gold_path(build_dir))
    require_non_empty(gold)
    report = _run_with_retries(
        "report", lambda: publish_report(gold, reports_dir, run_ts), retry_delay_seconds
    )
    quality_run, n_deliveries, report_rows = run_concurrently(
        spark,
        lambda: run_quality_checks(gold, output, run_ts, uniqueness, run_id=run_ts),
        gold.select("delivery_id").distinct().count,
        report.count,
    )
    if stop_on_fail and quality_run.status == FAIL:
        raise QualityGateError(
            f"{quality_run.failed_rows} of {quality_run.total_rows} gold rows fail; see {quality_run.detail_path}"
        )
    return RefreshResult(
        run_ts=run_ts,
        deliveries=n_deliveries,
        gold_rows=quality_run.total_rows,
        report_rows=report_rows,
        failed_rows=quality_run.failed_rows,
        dq_status=quality_run.status,
        report_path=snapshot_path(reports_dir, run_ts),
        log_path=run_log_path(output),
    )


def load_and_clean(
    landing: Landing, output: str, resume: bool = False
) -> CleaningResult:
    """Write the unified CSV table, then read it back and clean it.

    With ``resume``, skip the load if an earlier run already completed the unified table.
    """
    spark = landing.files.sparkSession
    if not (resume and is_complete(spark, unified_path(output))):
        load_unified(landing, output)
    return clean_unified_table(
        read_csv(spark, unified_path(output), UNIFIED_SCHEMA), output
    )


def clean_unified_table(unified: DataFrame, output: str) -> CleaningResult:
    """Clean the unified table, deduplicating identical records across all deliveries and sources."""
    position_columns = ("delivery_id", "record_no")
    columns = (*position_columns, *pupils.COLUMNS, "subject")
    require_columns(unified, columns)
    return clean_table(unified.select(*columns), output, position_columns)


def _run_with_retries(
    stage: str, run: Callable[[], DataFrame], delay_seconds: float
) -> DataFrame:
    """Run an idempotent stage with retries. A ``GradeworksError`` is deterministic, so it is not retried."""
    for attempt in range(1, STAGE_RETRIES + 1):
        try:
            return run()
        except GradeworksError:
            raise
        except Exception:
            logger.exception(
                "Attempt %d at the %s stage failed; trying again", attempt, stage
            )
            time.sleep(delay_seconds)
    return run()
