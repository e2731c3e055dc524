"""Point counts of rectangles against SQL and brute force."""

import random

import pytest

from ledgerpoint.operators.rectangles import points_in_rectangles
from ledgerpoint.plans import points as jobs
from ledgerpoint.plans.sql import reference_sql
from tests.helpers import assert_same_rows, sql_rows

RECTANGLE = "id int, x_low long, x_high long, y_low long, y_high long"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_rectangles_between_seeds_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.run_rectangle_point_counts(spark, data_dir),
                     sql_rows(data_dir, reference_sql("rectangle_point_counts")))


def test_rectangles_equal_brute_force(spark):
    rng = random.Random(3)
    ends = [-2**63, 2**63 - 1]
    points = [(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(300)] + [(x, y) for x in ends for y in ends] * 2
    rectangles = [(i, *(rng.randint(-11, 11) for _ in range(4))) for i in range(300)]
    rectangles += [(300, *ends, *ends), (301, -2**63, 0, 0, 2**63 - 1), (302, 3, 3, *ends)]
    found = points_in_rectangles(spark.createDataFrame(points + [(None, 1)], "x long, y long").repartition(3),
                                 spark.createDataFrame(rectangles + rectangles[:5] + [(303, None, 1, 1, 1)], RECTANGLE))
    assert dict(map(tuple, found.collect())) == {303: 0} | {
        i: sum(x0 <= x <= x1 and y0 <= y <= y1 for x, y in points) for i, x0, x1, y0, y1 in rectangles}


def test_no_points_or_no_rectangles(spark):
    none, some = spark.createDataFrame([], "x long, y long"), spark.createDataFrame([(1, 0, 5, 0, 5)], RECTANGLE)
    assert [tuple(row) for row in points_in_rectangles(none, some).collect()] == [(1, 0)]
    assert points_in_rectangles(none, some.limit(0)).count() == 0
