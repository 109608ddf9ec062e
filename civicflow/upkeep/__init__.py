"""Batch jobs for table maintenance: upserts, merges, backfills and retention."""
