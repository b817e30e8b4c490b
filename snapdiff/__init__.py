"""Change data capture between table snapshots, on Spark.

Given an old and a new complete copy of a table and its key columns, build the
changelog of inserted (``I``), updated (``U``) and deleted (``D``) rows as one
lazy DataFrame plan; read snapshots from and write changelogs to delimited
files; drive all of it from a field catalog; and keep a table current from a
changelog feed, in batch or as a stream.

The main entry points:

* ``diff`` / ``SnapshotPair`` - the changelog and its parts (``snapdiff.operators.diff``)
* ``run_cdc_job`` / ``run_catalog_cdc_job`` - file-to-file jobs (``snapdiff.plans.job``)
* ``run_merge_job`` - apply a changelog feed to a versioned table (``snapdiff.plans.feed_jobs``)
* ``start_feed_upsert`` / ``start_snapshot_diff`` - streaming (``snapdiff.streaming``)
"""

from snapdiff.operators.audit import apply_changelog, change_summary, key_audit
from snapdiff.operators.diff import SnapshotPair, diff, tag_row_image
from snapdiff.operators.feed import FeedLayout
from snapdiff.plans.feed_jobs import run_merge_job
from snapdiff.plans.job import CatalogJobSpec, JobSpec, run_catalog_cdc_job, run_cdc_job

__all__ = [
    "CatalogJobSpec",
    "FeedLayout",
    "JobSpec",
    "SnapshotPair",
    "apply_changelog",
    "change_summary",
    "diff",
    "key_audit",
    "run_catalog_cdc_job",
    "run_cdc_job",
    "run_merge_job",
    "tag_row_image",
]
