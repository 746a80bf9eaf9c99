"""Resumable end-to-end pipeline from a CSV export to the five report tables."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.audit import run_audit
from ordermart.jobs.clean_layer import load_clean_layer
from ordermart.jobs.staging import load_staging
from ordermart.jobs.warehouse import CHECKS, Warehouse
from ordermart.plans.reports import star_reports
from ordermart.schemas import CLEAN_PREFIX, REPORT_PREFIX, STAGING_PREFIX
from ordermart.session import run_concurrently
from ordermart.sources import files
from ordermart.sources.exports import export_paths, read_export
from ordermart.sources.shop import read_regions, source_path
from ordermart.sources.store import TableStore

log = logging.getLogger(__name__)

UNPUBLISHED_DIR = "unpublished"
_PROGRESS_FILE = "refresh_progress.json"


@dataclass(frozen=True)
class ExportOptions:
    """Parsing options for exports in a non-default format.

    ``time_pattern`` is a Spark datetime pattern accepted for order timestamps in addition to ``yyyy-MM-dd HH:mm:ss``.
    """

    time_pattern: str | None = None


class StarNotPublishedError(RuntimeError):
    """Raised when the new star schema violates a constraint. The published tables and reports are unchanged.

    The rejected tables and their reports are saved in the ``held_back`` store for inspection.
    """

    def __init__(self, checks_path: str, held_back: TableStore):
        super().__init__(
            f"The new star was not published but kept in {held_back.root}; see {checks_path} for the reason."
        )
        self.held_back = held_back


def write_reports(warehouse: Warehouse) -> None:
    """Compute the five reports from the star schema and write them to the same store."""
    reports = star_reports(warehouse.tables())
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.store.replace(REPORT_PREFIX + name, reports[name]),
        reports,
    )


@dataclass(frozen=True)
class _RefreshRun:
    input_dir: str
    options: ExportOptions
    store: TableStore
    warehouse: Warehouse

    def stage(self) -> None:
        load_staging(
            read_export(self.store.spark, self.input_dir),
            self.store,
            self.options.time_pattern,
        )
        self.store.replace(
            STAGING_PREFIX + "state_regions",
            read_regions(self.store.spark, self.input_dir),
        )

    def audit(self) -> None:
        run_audit(self.store.layer(STAGING_PREFIX), self.store)

    def clean(self) -> None:
        load_clean_layer(
            self.store.layer(STAGING_PREFIX),
            read_regions(self.store.spark, self.store.root),
            self.store,
        )

    def load(self) -> None:
        result = self.warehouse.load(self.store.layer(CLEAN_PREFIX))
        if not result.published:
            quarantine = Warehouse(
                TableStore(self.store.spark, self.store.path(UNPUBLISHED_DIR))
            )
            quarantine.replace(result.star)
            write_reports(quarantine)
            raise StarNotPublishedError(self.store.path(CHECKS), quarantine.store)

    def report(self) -> None:
        write_reports(self.warehouse)


# Stages in execution order. Each reads only the persisted output of earlier stages and overwrites its own tables.
STAGES: dict[str, Callable[[_RefreshRun], None]] = {
    "staging": _RefreshRun.stage,
    "audit": _RefreshRun.audit,
    "cleaning": _RefreshRun.clean,
    "warehouse": _RefreshRun.load,
    "reports": _RefreshRun.report,
}

# Maps each stage to the upstream stage whose tables it reads.
_UPSTREAM_STAGE = {
    "audit": "staging",
    "cleaning": "staging",
    "warehouse": "cleaning",
    "reports": "warehouse",
}


def run_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stage: str | None = None,
    options: ExportOptions | None = None,
    database: str | None = None,
) -> list[str]:
    """Run the given stage, or all pending stages, and return the names of the stages that ran.

    An incomplete run resumes at its first unfinished stage if the input file names, sizes and timestamps
    are unchanged; otherwise a new run starts. Running a stage marks all later stages as pending.
    A rejected star schema also resets progress, because the run cannot continue without a corrected export.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(
            f"There is no stage {stage!r}; choose from {', '.join(STAGES)}."
        )
    store = TableStore(spark, output_dir)
    if store.root == input_dir.rstrip("/"):
        raise ValueError("The output folder must not be the input folder.")
    run = _RefreshRun(
        input_dir, options or ExportOptions(), store, Warehouse(store, database)
    )
    input_paths = [
        *export_paths(spark, input_dir),
        source_path(spark, input_dir, "state_regions"),
    ]
    input_fingerprint = {
        "folder": input_dir,
        "files": files.fingerprint(spark, input_paths),
        **asdict(run.options),
    }
    progress = files.read_json(spark, store.path(_PROGRESS_FILE)) or {}
    finished = (
        progress["finished"] if progress.get("input") == input_fingerprint else []
    )
    if stage in _UPSTREAM_STAGE and _UPSTREAM_STAGE[stage] not in finished:
        raise RuntimeError(
            f"Stage {stage} needs stage {_UPSTREAM_STAGE[stage]} to have finished on this input."
        )

    def save_progress(stage_names: list[str]) -> list[str]:
        files.write_json(
            spark,
            store.path(_PROGRESS_FILE),
            {"input": input_fingerprint, "finished": stage_names},
        )
        return stage_names

    stage_order = list(STAGES)
    resume_at = next(
        (index for index, name in enumerate(stage_order) if name not in finished), 0
    )
    stages_to_run = [stage] if stage else stage_order[resume_at:]
    for name in stages_to_run:
        log.info("Stage %s", name)
        finished = save_progress(
            [
                earlier
                for earlier in stage_order[: stage_order.index(name)]
                if earlier in finished
            ]
        )
        try:
            STAGES[name](run)
        except StarNotPublishedError:
            save_progress([])
            raise
        finished = save_progress([*finished, name])
    return stages_to_run


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all stages on the export in ``data_dir`` and return the persisted monthly report.

    The report always reflects this export. If the star schema is rejected, an error is logged and the report
    is read from the quarantined tables; with ``strict``, `StarNotPublishedError` is raised instead.
    """
    store = TableStore.for_job(spark, output_dir, "refresh")
    try:
        run_refresh(spark, data_dir, store.root)
    except StarNotPublishedError as error:
        if strict:
            raise
        log.error("%s", error)
        store = error.held_back
    return store.read(REPORT_PREFIX + "monthly_revenue").orderBy("year", "month")
