"""The snapshot job: read the source, validate it, build the documents and upsert them by key."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame

from rowfold.actions import count_rows
from rowfold.errors import JobStopped
from rowfold.jobs.phases import PhaseLog
from rowfold.operators.digests import content_digest
from rowfold.plans.orders import MIGRATION
from rowfold.plans.validation import build_validated_documents
from rowfold.sources.catalog import Catalog, SourceSnapshot, read_source
from rowfold.sources.collection import Collection
from rowfold.sources.files import Journal, exists
from rowfold.workspace import PartitionedTable, new_scratch_path

RUNNING, COMPLETE = "running", "complete"

# A checkpoint of a run's progress. Only in-progress batched loads include the `waves` count.
RunRecord = dict[str, Any]


@dataclass(frozen=True)
class Snapshot:
    """Loads one document per active order. It never deletes, so it is always safe to rerun.

    Attributes:
        name: Identifies the job in logs and across restarts.
        source: The catalog that holds `orders` and `order_items`.
        target: The collection to write to.
        state_folder: Where the progress of each run is checkpointed.
        mode: The load mode. Only `snapshot` is supported.
        waves: The number of load batches. If greater than one, documents are staged first and an
            interrupted run resumes at the next batch, unless the source has changed.
    """

    name: str
    source: Catalog
    target: Collection
    state_folder: str
    mode: str = MIGRATION["mode"]
    waves: int = 1

    def __post_init__(self) -> None:
        if self.mode != MIGRATION["mode"]:
            raise ValueError(f"mode must be {MIGRATION['mode']}")
        if self.waves < 1:
            raise ValueError("waves must be at least 1")

    def run(
        self,
        log: PhaseLog | None = None,
        should_stop: Callable[[], bool] = lambda: False,
    ) -> None:
        """Run the job, polling `should_stop` between batches to allow a graceful shutdown."""
        log = log or PhaseLog(self.name)
        with log.phase("catalog_read") as counts:
            orders, items = read_source(self.source)
            counts["orders_count"], counts["items_count"] = count_rows(orders, items)

        with log.phase("transform") as transform_counts:
            documents, transform_counts["documents_count"] = build_validated_documents(
                orders, items
            )

        journal = self._runs()
        with log.phase("target_write") as counts:
            last_run = journal.last() or {}
            if self.waves == 1:
                journal.append({"status": RUNNING})
                self.target.load(documents)
                counts.update(transform_counts)
            else:
                staged, run = self._stage(
                    documents, content_digest(orders, items), last_run
                )
                self._load_in_waves(staged, run, journal, should_stop)
                counts["documents_count"] = run["documents_count"]
        journal.append({"status": COMPLETE, **counts})
        log.finish()

    def extracted(self) -> Self:
        """Return a copy of this job pinned to a source snapshot that runs and checks can share."""
        return replace(self, source=SourceSnapshot.of(self.source))

    def status(self) -> str | None:
        """Return `complete` if the last run finished, `running` if not, or None if never run."""
        return (self._runs().last() or {}).get("status")

    def _runs(self) -> Journal:
        return Journal(self.source.spark, f"{self.state_folder}/{self.name}")

    def _stage(
        self, documents: DataFrame, digest: str, last_run: RunRecord
    ) -> tuple[PartitionedTable, RunRecord]:
        """Stage the documents, or reuse intact staged data from a matching unfinished run."""
        spark = self.source.spark
        batched = documents.selectExpr(
            "*", f"pmod(xxhash64(_id), {self.waves}) AS wave"
        )
        plan = {"status": RUNNING, "waves": self.waves, "source_digest": digest}
        if plan.items() <= last_run.items() and exists(spark, last_run["staged"]):
            staged = PartitionedTable(batched, "wave", last_run["staged"])
            if staged.whole().count() == last_run["documents_count"]:
                return staged, last_run
        staged = PartitionedTable(
            batched, "wave", new_scratch_path(spark, "waves")
        ).write()
        count = staged.whole().count()
        return staged, {
            **plan,
            "staged": staged.path,
            "documents_count": count,
            "loaded": 0,
        }

    def _load_in_waves(
        self,
        staged: PartitionedTable,
        run: RunRecord,
        journal: Journal,
        should_stop: Callable[[], bool],
    ) -> None:
        for batch_index in range(run["loaded"], self.waves):
            journal.append({**run, "loaded": batch_index})
            if batch_index > run["loaded"] and should_stop():
                raise JobStopped(f"stopped after {batch_index} of {self.waves} waves")
            self.target.upsert(staged.part(batch_index))
