"""Age bands used by the age and gender spend report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels with their inclusive lower and upper ages.  The last band is
# closed at 70; any other age (or NULL) gets the empty label and is kept.
AGE_BANDS = [
    ("[10,20)", 10, 19),
    ("[20,30)", 20, 29),
    ("[30,40)", 30, 39),
    ("[40,50)", 40, 49),
    ("[50,60)", 50, 59),
    ("[60,70]", 60, 70),
]


def age_band(age: Column) -> Column:
    """Label of the band holding ``age``; ``''`` outside every band."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(""))
