"""Partition-scoped writes of stored tables."""

from adledger.sinks.tables import StoredTable, affected_days, by_partition, merge_scope, replace_days, upsert_days

__all__ = ["StoredTable", "affected_days", "by_partition", "merge_scope", "replace_days", "upsert_days"]
