"""Merging of overlapping outages, on small rows made up for the tests."""

import datetime as dt
import random

import pytest

from linkstats.operators import incidents as I

START = dt.datetime(2026, 3, 1, 23, 50)
OUTAGES = "host string, lost_samples long, first_lost_ts timestamp, last_lost_ts timestamp"
SAMPLES = "host string, ts timestamp"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def merged(outages, samples):
    """The same incidents by a plain loop over sorted rows."""
    groups = []
    for row in sorted(outages, key=lambda r: r[2:]):
        if groups and row[2] <= groups[-1][0]:
            groups[-1][0] = max(groups[-1][0], row[3])
            groups[-1][1].append(row)
        else:
            groups.append([row[3], [row]])
    return sorted(
        (rows[0][2], end, len(rows), sum(r[1] for r in rows), len({r[0] for r in rows}),
         len({host for host, ts in samples if rows[0][2] <= ts <= end})) for end, rows in groups)


def found(spark, outages, samples):
    result = I.network_incidents(spark.createDataFrame(outages, OUTAGES), spark.createDataFrame(samples, SAMPLES))
    return sorted(tuple(r) for r in result.collect())


def test_spans_that_share_an_instant_are_one_incident(spark):
    outages = [("a", 1, at(0), at(0)), ("b", 3, at(0), at(5)), ("c", 2, at(5), at(6)), ("a", 1, at(7), at(7))]
    samples = [(h, ts) for h, _, a, b in outages for ts in (a, b)] + [("d", at(3)), ("e", at(6.5)), ("d", at(3))]
    assert found(spark, outages, samples) == [(at(0), at(6), 4 - 1, 6, 3, 4), (at(7), at(7), 1, 1, 1, 1)]


@pytest.mark.parametrize("seed", range(3))
def test_random_outages_across_hours(spark, seed):
    """Long outages span several hours, short ones lie within a second of each other."""
    rng = random.Random(seed)
    outages = []
    for _ in range(120):
        begin = rng.randrange(0, 40_000, 20)
        length = rng.choice([0, 0, 0, 20, 40, 40, 200, 9_000 if rng.random() < 0.1 else 0])
        outages.append((f"h{rng.randrange(9)}", rng.randrange(1, 9), at(begin), at(begin + length)))
    samples = [(h, ts) for h, _, a, b in outages for ts in (a, b)]
    samples += [(f"s{rng.randrange(9)}", at(rng.randrange(50_000))) for _ in range(500)]
    assert found(spark, outages, samples) == merged(outages, samples)


def test_no_outages_give_no_incidents(spark):
    assert found(spark, [], [("a", at(0))]) == []
