"""A persisted table with one row per key that supports upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import quote, quote_all
from tablewright.operators.grouping import latest_per_key
from tablewright.operators.joins import is_broadcastable
from tablewright.sources.versioned import Version, VersionedTable


class KeyedTable:
    """A merge-on-read table: a full snapshot followed by delta versions that contain only changed rows.

    Applying a batch writes only that batch, regardless of table size. After ``max_changes``
    batches, the deltas are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self, storage: VersionedTable, key: str, max_changes: int = 16
    ) -> None:
        self.storage = storage
        self.key = key
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        """Return the current rows by merging the deltas into the latest snapshot."""
        *deltas, snapshot = self._versions_in_force() or [self.storage.current()]
        return self._overlay(
            self.storage.read(snapshot),
            [self.storage.read(version) for version in deltas],
        )

    def apply(
        self, df: DataFrame, remove_where: str = "false", **metadata: Any
    ) -> None:
        """Upsert the rows, which must be unique by key. Rows matching ``remove_where`` delete their key instead."""
        batch_df = df.selectExpr("*", f"coalesce({remove_where}, false) AS _removed")
        active_versions = self._versions_in_force()
        if not active_versions:
            self.storage.write(
                batch_df.filter("NOT _removed").drop("_removed"),
                full_copy=True,
                **metadata,
            )
        elif len(active_versions) > self.max_changes:
            self.storage.write(
                self._overlay(self.read(), [batch_df]), full_copy=True, **metadata
            )
        else:
            self.storage.write(batch_df, full_copy=False, **metadata)

    def merge_latest(self, batch_df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert the batch's latest row per key, if the key is new or the row is newer by ``order_by``.

        ``last_change`` is ``loaded`` for the initial load, and ``inserted`` or ``updated`` after that.
        Only a strictly newer row replaces a stored one, so the merge is idempotent.
        """
        incoming_df = latest_per_key(batch_df, self.key, order_by)
        if self.storage.latest() is None:
            self.apply(incoming_df.selectExpr("*", "'loaded' AS last_change"))
            return
        sort_key = f"struct({', '.join(quote_all(order_by))})"
        existing_df = self.read().selectExpr(quote(self.key), f"{sort_key} AS _stored")
        if is_broadcastable(incoming_df):
            # A left join cannot broadcast its left side, so prefilter to avoid shuffling the whole stored table.
            existing_df = existing_df.join(
                F.broadcast(incoming_df), self.key, "left_semi"
            )
        upserts_df = incoming_df.join(existing_df, self.key, "left").filter(
            f"_stored IS NULL OR {sort_key} > _stored"
        )
        last_change = "if(_stored IS NULL, 'inserted', 'updated') AS last_change"
        self.apply(upserts_df.selectExpr(*quote_all(incoming_df.columns), last_change))

    def _versions_in_force(self) -> list[Version]:
        """Return the versions from the newest back to and including the latest snapshot."""
        active_versions = []
        for version in self.storage.versions():
            active_versions.append(version)
            if version.manifest["full_copy"]:
                break
        return active_versions

    def _overlay(
        self, base_df: DataFrame, deltas_newest_first: list[DataFrame]
    ) -> DataFrame:
        if not deltas_newest_first:
            return base_df
        ranked_deltas = [
            delta_df.selectExpr("*", f"{-age} AS _recency")
            for age, delta_df in enumerate(deltas_newest_first)
        ]
        changes_df = reduce(DataFrame.unionByName, ranked_deltas)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").selectExpr(
            *quote_all(base_df.columns)
        )
        if len(ranked_deltas) > 1:
            changes_df = latest_per_key(changes_df, self.key, ["_recency"])
        return unchanged_df.unionByName(
            changes_df.filter("NOT _removed").drop("_removed", "_recency")
        )
