"""Snapshot reports against brute force on made-up rows."""

import datetime as dt
import random

import pytest
from snapdiff.sources.bucketed import bucket_count


def test_bucket_count_follows_the_size(spark, data_root):
    path = f"{data_root}/sf0.01/order_line_full.parquet"
    assert bucket_count(spark, path) == spark.sparkContext.defaultParallelism
    assert bucket_count(spark, path, bucket_bytes=1000) > 100
