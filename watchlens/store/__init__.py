"""Parquet tables written by the loaders: history, archive, bookmarks, quarantine, reports.

Plain Parquet has no unique index or ``MERGE``, so appends are insert-if-absent by an anti
join against the stored keys, decided and checkpointed before the write. One writer per
store is assumed.
"""
