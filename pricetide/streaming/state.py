"""Streaming state backed by warehouse tables. Reprocessing a micro-batch is safe."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetide.operators.joins import broadcast_if_small, join_null_safe
from pricetide.operators.ranking import SortOrder, dedup_by_priority
from pricetide.sources.warehouse import TableLayout, TableVersion, Warehouse

# Number of live table versions to retain for in-flight readers.
KEPT_VERSIONS = 20


class LiveTable:
    """A table that is overwritten atomically and expires its old versions."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse, self._name = warehouse, name
        self._written: deque[TableVersion] = deque()

    def replace(
        self, df: DataFrame, batch_id: int, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Commit ``df`` as the table version for this batch and return the stored data."""
        version = self._warehouse.draft(self._name, df, layout, batch_id)
        self._warehouse.commit(version)
        self._written.append(version)
        if len(self._written) > KEPT_VERSIONS:
            self._warehouse.discard(self._written.popleft())
        return self._warehouse.read_version(version)

    def add(self, deltas: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Add ``deltas`` to the running totals per key and return the updated totals.

        This is idempotent: the batch ID is committed with the totals, so replays are skipped.
        """
        warehouse, name = self._warehouse, self._name
        if warehouse.exists(name):
            current_version = warehouse.current(name)
            if current_version.batch_id >= batch_id:
                return warehouse.read_version(current_version)
            deltas = warehouse.read_version(current_version).unionByName(deltas)
        sum_exprs = [
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in keys
        ]
        return self.replace(deltas.groupBy(*keys).agg(*sum_exprs), batch_id)


class AppendOnlyTable:
    """An append-only log of each batch's rows. Replaying a batch only adds duplicate rows."""

    def __init__(self, warehouse: Warehouse, name: str, partition_by: str):
        self._warehouse = warehouse
        self._name = name
        self._layout = TableLayout(partition_by)

    def earlier(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Return rows from earlier batches matching ``df`` on ``keys``, including duplicates."""
        schema = _with_batch_id(df, batch_id).schema
        self._warehouse.create_if_missing(self._name, schema, self._layout)
        history = self._warehouse.read_touched(self._name, df)
        previous_rows = history.filter(col("batch_id") < batch_id).drop("batch_id")
        return join_null_safe(previous_rows, df.select(*keys), keys, "left_semi")

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. Call ``earlier`` first, as it creates the table."""
        self._warehouse.append(self._name, _with_batch_id(df, batch_id))


class KeyedTable:
    """A large merge-on-read table that keeps the first row per key by ``order``.

    Upsert cost scales with the batch size: each batch is deduplicated and appended as delta files
    without reading the base files, and readers re-rank only the keys in the deltas. Full or partial
    batch replays are therefore safe. The table is compacted once the delta size exceeds
    ``settle_share`` of the base size, which bounds both read and amortised write amplification.
    """

    _LAYOUT = TableLayout(partition_by="settled")

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        order: SortOrder,
        settle_share: float = 0.5,
    ):
        self._warehouse = warehouse
        self._name = name
        self._keys = keys
        self._order = order
        self._settle_share = settle_share
        self._states = LiveTable(warehouse, name)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        warehouse, name = self._warehouse, self._name
        deduplicated = self._winners(df).withColumn("settled", lit(0))
        warehouse.create_if_missing(name, deduplicated.schema, self._LAYOUT)
        warehouse.append(name, deduplicated)
        table_path = warehouse.current(name).path
        delta_bytes, base_bytes = (
            sum(
                file.size
                for file in warehouse.files.list_folder(f"{table_path}/settled={flag}")
            )
            for flag in (0, 1)
        )
        if delta_bytes > self._settle_share * base_bytes:
            compacted = self._winners(warehouse.read(name)).withColumn(
                "settled", lit(1)
            )
            self._states.replace(compacted, batch_id, self._LAYOUT)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self._warehouse.read(self._name)
        delta_keys = df.filter(col("settled") == 0).select(*self._keys).distinct()
        keys_to_merge = broadcast_if_small(delta_keys)
        merged = self._winners(
            join_null_safe(df, keys_to_merge, self._keys, "left_semi")
        )
        unchanged = join_null_safe(df, keys_to_merge, self._keys, "left_anti")
        return unchanged.unionByName(merged).drop("settled")

    def _winners(self, df: DataFrame) -> DataFrame:
        return dedup_by_priority(df, self._keys, self._order)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))
