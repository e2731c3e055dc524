"""Document fingerprints: threshold-scaled sketches of shingle hashes.

A fingerprint keeps every five-word shingle hash below a fixed fraction of the
hash range, so it grows with its text, and two fingerprints can be merged or
compared however unequal the texts are.  A text too short for that keeps its
``LEAST_HASHES`` smallest hashes.  ``limit`` says up to which value the kept
hashes are complete.  Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerpoint.llm.shingles import SHINGLE_WORDS

KEPT_FRACTION = 1 / 16
LEAST_HASHES = 32
LOWEST, HIGHEST = -2**63, 2**63 - 1
THRESHOLD = LOWEST + int(2**64 * KEPT_FRACTION)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: a struct of sorted ``hashes`` and their ``limit``.

    Words part at white space.  A text of one to four words is one shingle; NULL
    and a text without words have no hashes.  The steps are separate projections,
    so that each array is computed once.  Other columns stay, whatever their names; rows may repeat.
    """
    unused = "_" * max(map(len, df.columns))
    words, hashes, below = f"{unused}words", f"{unused}shingles", f"{unused}below"
    count = F.size(words)
    runs = F.sequence(F.lit(0), F.greatest(count - SHINGLE_WORDS, F.lit(0)))
    run_hash = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))
    split = F.split(F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\t-\r ]+", " ")), " ")
    many = F.size(below) >= LEAST_HASHES
    least = F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST_HASHES)
    return (df.withColumn(words, F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w)))
            .withColumn(hashes, F.when(count > 0, F.transform(runs, run_hash))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn(below, F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < F.lit(THRESHOLD)))))
            .withColumn(below, F.struct(F.when(many, F.col(below)).otherwise(least).alias("hashes"),
                                        many.alias("many")))
            .withColumn(name, F.struct(
                F.col(below)["hashes"].alias("hashes"),
                F.when(F.col(below)["many"], F.lit(THRESHOLD - 1))
                .when(F.size(F.col(below)["hashes"]) < LEAST_HASHES, F.lit(HIGHEST))
                .otherwise(F.element_at(F.col(below)["hashes"], -1)).alias("limit")))
            .drop(words, hashes, below))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other one has, 0 to 1.

    Both sketches are compared as far as both are complete.  Two texts without
    words are alike (1); one without words is unlike any other (0).
    """
    limit = F.least(a["limit"], b["limit"])
    common = F.size(F.filter(F.array_intersect(a["hashes"], b["hashes"]), lambda h: h <= limit))
    sizes = [F.size(F.filter(x["hashes"], lambda h: h <= limit)) for x in (a, b)]
    both_empty = (F.size(a["hashes"]) == 0) & (F.size(b["hashes"]) == 0)
    return (F.when(both_empty, 1.0)
            .otherwise(F.coalesce(F.try_divide(common.cast("double"), F.least(*sizes).cast("double")), F.lit(0.0))))


def fingerprint_text(fingerprint: Column) -> Column:
    """The kept hashes as hexadecimal numbers with a space between them."""
    return F.array_join(F.transform(fingerprint["hashes"], lambda h: F.hex(h)), " ")


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts together, complete as far as both are."""
    limit = F.least(a["limit"], b["limit"])
    return F.struct(F.array_sort(F.filter(F.array_union(a["hashes"], b["hashes"]), lambda h: h <= limit))
                    .alias("hashes"), limit.alias("limit"))
