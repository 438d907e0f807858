"""Commit streaming micro-batches to a table store with exactly-once semantics.

Inputs can be redelivered or arrive arbitrarily late, so no watermark could safely evict keys from
a state store. These streams therefore use no state store: previously processed records are in the
stored tables, and each batch reads only the partitions that its rows can belong to.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playledger.sources.scratch import ScratchSpace
from playledger.sources.store import Append, TableChange, TableStore

BatchHandler = Callable[[DataFrame, ScratchSpace], Mapping[str, TableChange]]
# Maps each changelog table to a function that reduces its rows to the current state.
CompactionFunctions = Mapping[str, Callable[[DataFrame], DataFrame]]

# Batches between compactions. Each batch adds small folders; compacting only the new ones means
# each row is rewritten once.
MERGE_EVERY = 100


def _list_all_folders(store: TableStore) -> set[str]:
    return {folder for table in store.table_names for folder in store.folders(table)}


def _compact_new_folders(
    store: TableStore, baseline_folders: set[str], compaction_fns: CompactionFunctions
) -> None:
    changes = {}
    for table in store.table_names:
        folders = [
            f
            for f in store.folders(table)
            if table in compaction_fns or f not in baseline_folders
        ]
        if len(folders) > 1:
            df = store.read(table, folders)
            changes[table] = Append(
                compaction_fns[table](df) if table in compaction_fns else df, folders
            )
    store.commit(changes)


def start_stream(
    name: str,
    source: DataFrame,
    store: TableStore,
    batch_handler: BatchHandler,
    interval: str | None = None,
    compaction_fns: CompactionFunctions | None = None,
) -> StreamingQuery:
    """Commit the changes that ``batch_handler`` returns for each micro-batch of ``source``.

    The batch id is committed with the changes, so a batch that Spark replays after a restart is
    detected and skipped. With a trigger ``interval`` such as ``"1 minute"`` the stream runs until
    it is stopped; without one it processes all available data and terminates.
    """
    last_batch_key = f"last_batch_of_{name}"
    # The checkpoint path is kept in the store's metadata, so a reset store gets a new checkpoint.
    checkpoint = store.notes.setdefault(
        f"checkpoint_of_{name}", f"streams/{name}-{uuid4().hex}"
    )
    baseline_folders = _list_all_folders(store)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.notes.get(last_batch_key) != batch_id:
            with ScratchSpace(store.spark) as scratch:
                store.commit(
                    batch_handler(batch_df, scratch), {last_batch_key: batch_id}
                )
        if (batch_id + 1) % MERGE_EVERY == 0:
            _compact_new_folders(store, baseline_folders, compaction_fns or {})
            baseline_folders.update(_list_all_folders(store))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", store.location(checkpoint))
        .trigger(**trigger)
        .start()
    )
