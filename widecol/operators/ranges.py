"""Data-drawn key ranges that stay balanced when one key is very heavy.

Spark's range partitioner cuts at sampled keys, so a key holding a large
share of the rows ends up in a range together with its neighbours. Here the
split keys are cut from a bounded sample: a key heavier than one range's
share gets a range of its own (split keys ``k`` and the next possible key
``k + 0x00``), and the rest is cut into ranges of about equal weight. Only
the sample (a few hundred keys per range) reaches the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from widecol.functions.binary import range_id


@dataclass(frozen=True)
class KeyRanges:
    """Split keys (range r holds keys in [split[r-1], split[r])) and heavy single-key ranges."""

    split_keys: list[bytes]
    heavy: dict[int, int]  # range id -> how many even shares its one key weighs, rounded up

    def range_of(self, key: Column) -> Column:
        return range_id(key, self.split_keys)


def plan_ranges(sample: list[bytes], parts: int) -> KeyRanges:
    """Cut sample keys into at most ``parts`` ranges of about equal weight.

    Keys weighing at least one range's share get single-key ranges. If the
    cut needs too many ranges, the share per range grows by 5% and the cut
    is redone.
    """
    if not sample or parts <= 1:
        return KeyRanges([], {})
    counts = Counter(sample)
    keys = sorted(counts)
    target = len(sample) / parts
    while True:
        splits, heavy_keys = _cut(keys, counts, target)
        if len(splits) + 1 <= parts:
            heavy = {
                sum(1 for s in splits if s <= k): max(1, math.ceil(counts[k] / (len(sample) / parts)))
                for k in heavy_keys
            }
            return KeyRanges(splits, heavy)
        target *= 1.02


def _cut(keys: list[bytes], counts: Counter, target: float) -> tuple[list[bytes], list[bytes]]:
    """Split keys so that no range of several keys weighs more than ``target``; a heavier key is a range by itself."""
    splits: set[bytes] = set()
    heavy: list[bytes] = []
    weight = 0
    for k in keys:
        if counts[k] >= target:
            splits |= {k, k + b"\x00"}
            heavy.append(k)
            weight = 0
            continue
        if weight + counts[k] > target:
            splits.add(k)
            weight = 0
        weight += counts[k]
    return sorted(splits), heavy


def sample_keys(df: DataFrame, parts: int, per_range: int = 200, seed: int = 17) -> list[bytes]:
    """A bounded random sample of ``row_key`` (one entry per row), about ``per_range`` per range."""
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, per_range * parts / total)
    return [bytes(r.row_key) for r in df.select("row_key").sample(fraction=fraction, seed=seed).collect()]
