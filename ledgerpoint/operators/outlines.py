"""Convex outlines of groups of points.

The outline of a set is the outline of the outlines of its parts.  Every task therefore
reduces its points to the corners of each group, and only these corners are shuffled.
Whole-number coordinates keep outlines short: in a square of side n, one has fewer than
``8 * n ** (2/3)`` corners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Point = tuple[int, int]


def convex_outline(points: list[Point]) -> list[Point]:
    """Corners counterclockwise from the lowest ``(x, y)``, in exact integer arithmetic.

    Points between two corners are left out.  Points on one line give its two ends,
    equal points give one.
    """
    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered
    lower, upper = _chain(ordered), _chain(ordered[::-1])
    return lower[:-1] + upper[:-1]


def _chain(ordered: list[Point]) -> list[Point]:
    """The points at which a path along one side of the set turns left."""
    corners: list[Point] = []
    for x, y in ordered:
        while len(corners) > 1:
            (ax, ay), (bx, by) = corners[-2:]
            if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                break
            corners.pop()
        corners.append((x, y))
    return corners


def group_outlines(points: DataFrame, group: str) -> DataFrame:
    """Corners of each group of ``points`` (``x``, ``y`` and the integer column ``group``).

    Returns ``group``, ``corner`` (from 0), ``x`` and ``y``.  No column may be NULL.
    """
    kind = points.schema[group].dataType.simpleString()

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corners: dict[int, list[Point]] = {}
        for pdf in batches:
            for key, rows in _column_ends(pdf, group).groupby(group):
                corners[key] = convex_outline(corners.get(key, []) + list(zip(rows["x"].tolist(), rows["y"].tolist())))
        for key, outline in corners.items():
            yield _table(group, key, outline)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _table(group, key[0], convex_outline(list(zip(rows["x"].tolist(), rows["y"].tolist()))))

    schema = f"`{group}` {kind}, corner int, x long, y long"
    return points.select(group, "x", "y").mapInPandas(parts, schema).groupBy(group).applyInPandas(merge, schema)


def _column_ends(pdf: pd.DataFrame, group: str) -> pd.DataFrame:
    """Lowest and highest point of each group for each ``x``; no other can be a corner."""
    ends = pdf.groupby([group, "x"])["y"].agg(["min", "max"]).reset_index()
    return pd.concat([ends[[group, "x", end]].set_axis([group, "x", "y"], axis=1) for end in ("min", "max")])


def _table(group: str, key: int, outline: list[Point]) -> pd.DataFrame:
    return pd.DataFrame({group: key, "corner": np.arange(len(outline), dtype=np.int32),
                         "x": [p[0] for p in outline], "y": [p[1] for p in outline]})
