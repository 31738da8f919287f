"""End-to-end batch pipeline: extract, transform, report, load, publish and log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from vendaval import schemas
from vendaval.operators.cleaning import Feeds
from vendaval.operators.star import Star
from vendaval.plans.extract import Inputs, extract, read_raw
from vendaval.plans.load import load_staging, load_star
from vendaval.plans.transform import transform
from vendaval.plans.warehouse import Warehouse
from vendaval.runtime import clock, files, scratch
from vendaval.runtime.session import run_concurrently
from vendaval.sources.table_folder import TableFolder

# Stage name recorded in the run log for a full pipeline run.
RUN_STAGE = "pipeline_completo"


class Workspace:
    """Directory layout of one deployment: `raw`, `processed`, `quality` and `warehouse`.

    `file_format` applies to the raw and processed tables; the warehouse is always Parquet.
    Those tables are `compact` by default because every run writes the sales to them several times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        *,
        compact: bool = True,
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.raw, self.processed = (
            TableFolder(spark, files.join(root, layer), file_format, compact=compact)
            for layer in ("raw", "processed")
        )
        self.quality_dir = files.join(root, "quality")
        self.warehouse = Warehouse(spark, files.join(root, "warehouse"))

    def superseded(self) -> list[str]:
        """List data folders from earlier runs that are no longer referenced by any table."""
        stores = [
            self.raw,
            self.processed,
            *(self.warehouse[name] for name in schemas.WAREHOUSE),
        ]
        return [folder for store in stores for folder in store.superseded()]


def run_etl(
    workspace: Workspace,
    inputs: Inputs,
    source: str = "auto",
    *,
    reset: bool = False,
    should_stop: Callable[[], bool] | None = None,
) -> int:
    """Run the pipeline and return the number of fact rows loaded.

    Existing surrogate keys are preserved, so a rerun on the same feeds adds rows only to the run
    log. `reset` instead clears the warehouse first, once the new star schema is ready to load.
    """
    started_at = clock.utc_now()
    batch_id = clock.batch_id(started_at)
    spark = workspace.spark
    workspace.warehouse.log.table.create()
    with workspace.warehouse.log.stage(RUN_STAGE) as run, scratch.scope(spark):
        extraction = extract(
            spark,
            inputs,
            source,
            save_to=workspace.raw,
            ingested_at=started_at,
            batch_id=batch_id,
        )
        result = transform(
            extraction.feeds, workspace.processed, workspace.quality_dir, batch_id
        )
        run.rows = _load_warehouse(workspace, reset, should_stop, result.has_unique_ids)
        run.details = batch_id
    return run.rows


def resume_etl(workspace: Workspace) -> int:
    """Resume a run that was interrupted during the load stage, using its saved tables.

    This is a no-op if the log shows that the run succeeded. Returns the number of fact rows loaded.
    """
    batch_ids = workspace.raw.batches(Feeds._fields) | workspace.processed.batches(
        Star._fields
    )
    if len(batch_ids) > 1 or None in batch_ids:
        raise RuntimeError(
            "The last run stopped before it had saved its tables; run it again"
        )
    (batch_id,) = batch_ids
    if completed_run := workspace.warehouse.log.success(RUN_STAGE, batch_id):
        return completed_run.registros
    with workspace.warehouse.log.stage(RUN_STAGE) as run:
        run.rows, run.details = _load_warehouse(workspace), batch_id
    return run.rows


def _load_warehouse(
    workspace: Workspace,
    reset: bool = False,
    should_stop: Callable[[], bool] | None = None,
    has_unique_ids: bool = False,
) -> int:
    warehouse = workspace.warehouse
    warehouse.create(reset=reset)
    _, fact_count = run_concurrently(
        workspace.spark,
        lambda: load_staging(warehouse, read_raw(workspace.raw)),
        lambda: load_star(warehouse, workspace.processed, should_stop, has_unique_ids),
    )
    warehouse.publish_views()
    return fact_count
