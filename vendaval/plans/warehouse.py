"""The warehouse: two staging tables, the star schema and the run log, with views on top."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vendaval import schemas
from vendaval.operators.star import Star
from vendaval.plans.run_log import RunLog
from vendaval.plans.views import VIEWS
from vendaval.runtime import files
from vendaval.runtime.session import run_concurrently
from vendaval.sources.stored_table import StoredTable

# Partition the fact table by month (`yyyymm`) to limit how much data a correction rewrites.
FACT_MONTH = "coalesce(date_key div 100, 0)"

# Session config key identifying the warehouse that table names resolve to.
ACTIVE_WAREHOUSE_CONF = "spark.vendaval.warehouse"


class Warehouse:
    """Manages the seven tables under `root`. All state is stored in files, so any process can resume."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = files.HadoopFileSystem(spark, root)
        self.root = self._files.absolute(str(root))
        self._views = files.join(self.root, "views.json")
        self._tables = {
            name: StoredTable(
                spark,
                files.join(self.root, name),
                schema,
                partition_by={"ano_mes": FACT_MONTH} if name == "fact_sales" else None,
                on_change=partial(self._bind, name),
            )
            for name, schema in schemas.WAREHOUSE.items()
        }
        self.log = RunLog(self["executions"])

    def __getitem__(self, name: str) -> StoredTable:
        return self._tables[name]

    def create(self, *, reset: bool = False) -> None:
        """Create any missing tables. If `reset` is set, truncate all seven, including the run log."""
        for table in self._tables.values():
            if reset or not table.exists():
                table.clear()

    def star(self) -> Star:
        return Star(*(self[name].read() for name in Star._fields))

    def publish_views(self, views: Mapping[str, str] = VIEWS) -> None:
        """Upsert `views` (name to SQL) into the stored definitions and `open` the warehouse."""
        self._files.replace_text(
            self._views, json.dumps({**self.views(), **views}, indent=2)
        )
        self.open()

    def views(self) -> dict[str, str]:
        """Return the SQL of each published view, keyed by name."""
        if not self._files.exists(self._views):
            return {}
        return json.loads(self._files.read_text(self._views))

    def open(self) -> None:
        """Register the tables and published views as temp views in this session.

        They reflect all writes from this session. Use `sql` to pick up writes from other sessions.
        """
        self.spark.conf.set(ACTIVE_WAREHOUSE_CONF, self.root)
        run_concurrently(
            self.spark, *(partial(self._bind, name) for name in self._tables)
        )
        views = self.views().items()
        statements = (
            f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}" for name, sql in views
        )
        run_concurrently(
            self.spark,
            *(partial(self.spark.sql, statement) for statement in statements),
        )

    def sql(self, statement: str) -> DataFrame:
        """Refresh the tables and views to pick up writes from any session, then run `statement`."""
        self.open()
        return self.spark.sql(statement)

    def _bind(self, name: str) -> None:
        if self.spark.conf.get(ACTIVE_WAREHOUSE_CONF, None) == self.root:
            self[name].read().createOrReplaceTempView(name)
