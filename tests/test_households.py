"""Tests for grouping devices into households using connected components of the device map."""

from __future__ import annotations

import itertools
import random

from dwellrank.operators.households import device_households
from tests.compare import assert_rows_equal
from tests.shops import source


def test_handles_long_chains_hubs_and_device_customer_id_collisions(spark):
    ordered_devices = [f"a{i:03d}" for i in range(40)]
    shuffled_devices = random.Random(5).sample([f"b{i:03d}" for i in range(60)], 60)
    guest_devices = [f"c{i:03d}" for i in range(300)]
    adjacent_pairs = [
        *itertools.pairwise(ordered_devices),
        *itertools.pairwise(shuffled_devices),
    ]
    edges = [(device, "+".join(pair)) for pair in adjacent_pairs for device in pair]
    edges += [(device, "guest") for device in guest_devices * 2]
    edges += [("x", "y"), ("y", "x"), ("", "x"), ("unlinked", None), (None, "guest")]
    expected = [
        *((device, "a000", 40, 39) for device in ordered_devices),
        *((device, "b000", 60, 59) for device in shuffled_devices),
        *((device, "c000", 300, 1) for device in guest_devices),
        ("x", "x", 1, 1),
        ("y", "", 2, 1),
        ("", "", 2, 1),
    ]
    assert_rows_equal(device_households(source(spark, "device_map", edges)), expected)
