"""Exports and archive jobs, value by value."""

import glob
import os

import pyarrow.parquet as pq

from linkstats.plans import exports, reports


def _text_rows(spark, path):
    return sorted((tuple(r) for r in spark.read.option("header", "true").csv(path).collect()), key=repr)


def test_exported_timeline_holds_the_timeline(spark, sf001, scratch):
    path = exports.export_store_timeline(spark, sf001, scratch)
    want = reports.timeline(spark, sf001).select(*exports.TIMELINE_EXPORT_NAMES)
    shown = [tuple(None if v is None else repr(v) if isinstance(v, float) else v for v in r) for r in want.collect()]
    got = spark.read.option("header", "true").csv(path)
    assert got.columns == list(exports.TIMELINE_EXPORT_NAMES.values())
    assert len(shown) > 100 and [r[1] for r in shown] == sorted(r[1] for r in shown)

    def values(rows):  # numbers as numbers: both sides may print the last digit in their own way
        def value(v):
            try:
                return round(float(v), 9)
            except (TypeError, ValueError):
                return v
        return sorted((tuple(map(value, r)) for r in rows), key=repr)
    assert values(map(tuple, got.collect())) == values(shown)
