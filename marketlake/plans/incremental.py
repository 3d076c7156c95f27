"""Load each bulk price file exactly once, across repeated or interrupted runs."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.csv_lines import (
    decode_price_lines,
    ragged_lines,
    drop_ragged_lines,
)
from marketlake.operators.joins import lookup
from marketlake.schemas import BAR_SCHEMA, CSV_LINE_SCHEMA, LONG, build_schema
from marketlake.session import cached
from marketlake.sinks.tables import BatchTable, SideTable
from marketlake.storage import Folder, Location

_PLANNED = "_PLANNED"
_LOADED = "_LOADED"


class IncrementalPriceLoad:
    """Incrementally load price lines into a table, tracking the loaded files in a ledger.

    Each load records its files in the ledger, writes their rows as one numbered batch, and is then
    marked as loaded. An unfinished load is replayed with the same files and batch ID, overwriting
    any output from the interrupted run.
    """

    def __init__(self, spark: SparkSession, table: Location, ledger: Location):
        self.spark = spark
        ledger = Folder(spark, ledger)
        self.table = BatchTable(
            spark,
            table,
            build_schema(build_schema(file_id=LONG, line_no=LONG), BAR_SCHEMA),
        )
        self.ragged_lines = SideTable(
            spark, f"{ledger.path}/ragged_lines", CSV_LINE_SCHEMA
        )
        self._loads = ledger / "loads"

    def run(self, lines: DataFrame) -> int:
        """Load the pending files in ``lines`` and return the number of batches written.

        File IDs must be stable across runs, so download with ``by_content``.
        """
        self.table.create_if_absent()
        input_files = lines.select("file_id").distinct()
        pending = sorted(self._numbers(_PLANNED) - self._numbers(_LOADED))
        if (
            pending
            and not self._files(pending)
            .join(input_files, "file_id", "left_anti")
            .isEmpty()
        ):
            raise ValueError("the input lacks files that a stopped load had begun")
        with cached(
            input_files.join(
                self._files(self._numbers(_PLANNED)), "file_id", "left_anti"
            )
        ) as new_files:
            if new_files.count():
                pending.append(self._plan(new_files))
        for batch_id in pending:
            self._load(batch_id, lines)
        return len(pending)

    def loaded_files(self) -> DataFrame:
        return self._files(self._numbers(_LOADED))

    def _plan(self, files: DataFrame) -> int:
        batch_id = max(map(int, self._loads.names()), default=0) + 1
        ledger_entry = self._loads / str(batch_id)
        files.hint("rebalance").write.parquet(ledger_entry.path)
        ledger_entry.mark(_PLANNED)
        return batch_id

    def _load(self, batch_id: int, lines: DataFrame) -> None:
        batch_lines = lookup(lines, self._files([batch_id]), ["file_id"], "left_semi")
        with cached(decode_price_lines(batch_lines)) as decoded:
            self.ragged_lines.write_batch(ragged_lines(decoded), batch_id)
            self.table.write_batch(drop_ragged_lines(decoded), batch_id)
        (self._loads / str(batch_id)).mark(_LOADED)

    def _numbers(self, marker: str) -> set[int]:
        return {
            int(name)
            for name in self._loads.names()
            if self._loads.has(f"{name}/{marker}")
        }

    def _files(self, batch_ids: set[int] | list[int]) -> DataFrame:
        paths = [f"{self._loads.path}/{batch_id}" for batch_id in batch_ids]
        return self.spark.read.schema(build_schema(file_id=LONG)).parquet(*paths)
