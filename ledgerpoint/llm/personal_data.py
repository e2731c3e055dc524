"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give the base spans.  They miss data in looser formats, and data
that runs into the number beside it.  Generators of high recall therefore propose
more spans, which may overlap.  Boosted trees judge each one by its format and the words around it.
Those above their kind's threshold that no base span covers are added, the likelier
one where two overlap.

Texts are searched and judged with Spark's own functions alone.  The trees are
fitted beforehand, to made-up lines, and become one SQL expression.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerpoint.llm.boosting import BoostedTrees, fit
from ledgerpoint.llm.personal_samples import CONTEXT_WORDS, OTHER_WORDS, labelled_lines
from ledgerpoint.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and a start outside the run of equal characters keep the search linear
# in very long runs.  ``\G`` is where the match before ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTES = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
IP_PARTS = rf"^{BYTES}(?:\.{BYTES}){{3}}$"
# Looser formats, each of bounded length but for the parts of an address.
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[\[(](?:at|AT)[\])])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]++){1,4}+",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])[0-9]{4}[\x20-]?[0-9]{4,6}[\x20-]?[0-9]{4,5}(?:[\x20-]?[0-9]{1,4})?(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)[\x20.-]?|[0-9]{2,4}[\x20./-])"
             r"[0-9]{2,8}(?:[\x20.-][0-9]{2,5}){0,3}(?![0-9])",
}
# A text without these can't hold a match.
PATTERN_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
GENERATOR_NEEDS = {"email": r"@|[\[(](?:at|AT)[\])]", "ip": ":[0-9A-Fa-f]*:", "card": "[0-9]{4}", "phone": "[0-9]{2}"}
BEFORE_CHARS, AFTER_CHARS = 24, 8

SAMPLE_LINES = 6_000
# Of the added spans, at least this share must be right on lines that the trees have not seen.
PRECISION = 0.99
SPAN = "array<struct<start:bigint,kind:int,end:bigint,score:double>>"


def find_personal_data(docs: DataFrame, trees: BoostedTrees, thresholds: dict[str, float]) -> DataFrame:
    """Personal data in the whole text of every document.

    ``docs`` needs ``doc_id`` and ``text``; NULL counts as an empty text.  Returns
    ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (digest of
    the base spans) and ``spans`` (those and the added ones), both written as
    ``kind:start:end`` in code points, by start and joined by commas.  Rows that repeat
    are searched each for itself.
    """
    found = with_spans(docs.select("doc_id", "text"), trees, thresholds)
    count = lambda i: F.size(F.filter("base", lambda span: span["kind"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
                        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("base", "added"))).alias("spans"))


def redact_personal_data(docs: DataFrame, trees: BoostedTrees, thresholds: dict[str, float]) -> DataFrame:
    """``docs`` with a placeholder like ``<EMAIL>`` for each span in ``text``; other columns stay.

    Spans that overlap become one placeholder, named by the first.  NULL stays NULL.
    """
    found = with_spans(docs.select(F.struct("*").alias("row"), "text"), trees, thresholds)
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring("text", (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        parts = F.when(span["start"] < done["at"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(kept, F.element_at(names, span["kind"] + 1))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring("text", (done["at"] + 1).cast("int"), F.length("text")))

    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(F.col("row")["text"])
    return (found.withColumn("spans", F.array_sort(F.concat("base", "added"))).withColumn("clean", clean)
            .select(*(F.col("clean").alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns)))


def with_spans(docs: DataFrame, trees: BoostedTrees, thresholds: dict[str, float]) -> DataFrame:
    """Add the ``base`` spans and the ``added`` ones to ``docs``, whose ``text`` is no longer NULL."""
    scored = (f"transform(candidates, c -> named_struct('start', c.start, 'kind', c.kind, 'end', c.end, "
              f"'score', {tree_sql(trees, 'c.features')} - element_at({_sql_list(thresholds[kind] for kind in KINDS)}, c.kind + 1)))")
    return (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("base", base_spans(F.col("text")))
            .withColumn("candidates", candidates(F.col("text")))
            .withColumn("likely", F.filter(F.expr(scored), lambda span: span["score"] >= 0))
            .withColumn("added", F.when(F.size("likely") > 0, F.expr(ADDED_SPANS)).otherwise(F.array().cast(SPAN)))
            .drop("candidates", "likely"))


# Goes through base spans, which have no score, and likely ones by their start.  ``last`` is the
# likely span that a later one may still replace, and ``covered`` the end of all base spans so far.
ADDED_SPANS = f"""
    aggregate(
        array_sort(concat(base, likely)),
        named_struct('kept', CAST(array() AS {SPAN}), 'last', CAST(array() AS {SPAN}), 'covered', 0L),
        (done, x) -> CASE
            WHEN x.score IS NULL THEN named_struct(
                'kept', concat(done.kept, filter(done.last, l -> l.end <= x.start)),
                'last', CAST(array() AS {SPAN}), 'covered', greatest(done.covered, x.end))
            WHEN x.start < done.covered OR exists(done.last, l -> l.end > x.start AND l.score >= x.score) THEN done
            ELSE named_struct('kept', concat(done.kept, filter(done.last, l -> l.end <= x.start)),
                              'last', array(x), 'covered', done.covered)
        END,
        done -> concat(done.kept, done.last))"""


def base_spans(text: Column) -> Column:
    """Spans of the strict patterns, by start and then kind, without a score."""
    digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    card = lambda value: F.translate(value, " -", "")
    holds = {"email": lambda value: F.lit(True), "ip": lambda value: value.rlike(IP_PARTS),
             "card": lambda value: F.length(card(value)).between(12, 19) & F.call_function("luhn_check", card(value)),
             "phone": lambda value: digits(value).between(9, 15)}

    def spans(i: int, kind: str) -> Column:
        right = F.filter(matches(text, PATTERNS[kind], PATTERN_NEEDS[kind]), lambda m: holds[kind](m["value"]))
        return F.transform(right, lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end"),
                                                     F.lit(None).cast("double").alias("score")))

    return F.array_sort(F.concat(*(spans(i, kind) for i, kind in enumerate(KINDS))).cast(SPAN))


def candidates(text: Column) -> Column:
    """All spans that the generators propose, with their ``features``."""
    def proposed(i: int, kind: str) -> Column:
        return F.transform(matches(text, GENERATORS[kind], GENERATOR_NEEDS[kind]), lambda m: F.struct(
            m["start"].alias("start"), F.lit(i).alias("kind"), m["end"].alias("end"),
            F.array(F.lit(float(i)), *features(m)).alias("features")))

    return F.concat(*(proposed(i, kind) for i, kind in enumerate(KINDS)))


def matches(text: Column, pattern: str, needed: str) -> Column:
    """Leftmost matches that don't overlap: ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it."""
    values, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    paired = F.zip_with(values, pieces, lambda value, piece: F.struct(value.alias("value"), piece.alias("piece")))
    length = lambda pair: F.length(pair["piece"]) + F.coalesce(F.length(pair["value"]), F.lit(0))
    # Both arrays are read more than once, so they are bound to names first.
    bound = F.transform(F.array(paired), lambda pairs: F.struct(
        pairs.alias("pairs"), running_total(F.transform(pairs, length)).alias("starts")))

    def placed(whole: Column) -> Column:
        pairs, starts = whole["pairs"], whole["starts"]
        return F.transform(F.slice(pairs, 1, F.size(pairs) - 1), lambda pair, i: F.struct(
            (F.get(starts, i) + F.length(pair["piece"])).alias("start"),
            (F.get(starts, i) + length(pair)).alias("end"), pair["value"].alias("value"),
            F.right(pair["piece"], F.lit(BEFORE_CHARS)).alias("before"),
            F.left(F.get(pairs, i + 1)["piece"], F.lit(AFTER_CHARS)).alias("after")))

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")
    return F.when(text.rlike(needed), F.flatten(F.transform(bound, placed))).otherwise(none)


def running_total(lengths: Column, block: int = 256) -> Column:
    """The sum of all numbers before each one.

    Appending to an array copies it.  Totals within blocks, and over blocks, keep that cheap in long arrays.
    """
    def within(numbers: Column, first: Column) -> Column:
        start = F.struct(first.cast("long").alias("total"), F.array().cast("array<bigint>").alias("seen"))
        return F.aggregate(numbers, start, lambda done, x: F.struct(
            (done["total"] + x).alias("total"), F.concat(done["seen"], F.array(done["total"])).alias("seen")),
            lambda done: done["seen"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int")),
                         lambda i: F.slice(lengths, i * block + 1, F.lit(block)))
    sums = F.transform(blocks, lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x))
    return F.flatten(F.zip_with(blocks, within(sums, F.lit(0)), within))


def features(m: Column) -> list[Column]:
    """What the trees know of a match: its characters, the words before it, and what touches it."""
    value, before = m["value"], F.lower(m["before"])
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = lambda char: F.length(value) - F.length(F.replace(value, F.lit(char), F.lit("")))
    luhn = F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    tests = [luhn, value.startswith("+"), value.contains("("), value.contains("::"), F.lower(value).rlike(r"[\[(]at"),
             *(before.rlike(rf"(?:^|[^a-z])(?:{'|'.join(words)})") for words in (*CONTEXT_WORDS.values(), OTHER_WORDS)),
             m["before"].rlike(r"[A-Za-z0-9_/.,#=$€£-]$"), m["after"].rlike(r"^(?:[A-Za-z0-9_/=€$%°-]|[.,][0-9])")]
    groups = F.transform(F.split(value, "[^0-9A-Za-z]+"), lambda group: F.length(group))
    return [F.length(digits).cast("double"), F.length(value).cast("double"), F.size(groups).cast("double"),
            F.array_max(groups).cast("double"), F.array_min(groups).cast("double"),
            F.size(F.array_distinct(F.split(digits, ""))).cast("double"),
            *(count(char).cast("double") for char in " .-:/@"), *(test.cast("double") for test in tests)]


def tree_sql(trees: BoostedTrees, row: str) -> str:
    """The sum of all trees over an array of features, as a SQL expression."""
    inner = trees.features.shape[1]

    def node(tree: int, i: int) -> str:
        if i >= inner:
            return f"{trees.values[tree, i - inner]:.6f}D"
        if not np.isfinite(trees.thresholds[tree, i]):
            return node(tree, 2 * i + 1)
        return (f"IF({row}[{trees.features[tree, i]}] > {float(trees.thresholds[tree, i])!r}D, "
                f"{node(tree, 2 * i + 2)}, {node(tree, 2 * i + 1)})")

    return f"({' + '.join([f'{trees.start:.6f}D', *(node(tree, 0) for tree in range(len(trees.features)))])})"


def train(spark: SparkSession, lines: int = SAMPLE_LINES, seed: int = 11) -> tuple[BoostedTrees, dict[str, float]]:
    """Fit the trees to made-up lines, and set each kind's threshold on a third of them that is held out.

    The sample has a fixed size.  Its features come from the same expressions as those of the corpus.
    """
    sample = labelled_lines(random.Random(seed), lines)
    proposed = (spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(sample)], "line int, text string")
                .select("line", "text", F.explode(candidates(F.col("text"))).alias("c"))
                .select("line", "c.*").orderBy("line", "kind", "start").collect())
    rows = np.array([row.features for row in proposed])
    right = np.array([sample[row.line][1] == KINDS[row.kind] and sample[row.line][0][row.start:row.end] == sample[row.line][2]
                      for row in proposed])
    held_out = np.array([row.line % 3 == 0 for row in proposed])
    trees = fit(rows[~held_out], right[~held_out], trees=40, depth=3, rate=0.3)
    chance = trees.probability(rows)
    score = np.log(chance / (1 - chance))
    thresholds = {}
    for i, kind in enumerate(KINDS):
        at = held_out & (rows[:, 0] == i)
        order = np.argsort(-score[at])
        precision = np.cumsum(right[at][order]) / np.arange(1, at.sum() + 1)
        enough = np.flatnonzero(precision >= PRECISION)
        # Even odds are asked for at least; a kind that never gets there adds nothing.
        thresholds[kind] = max(0.0, float(score[at][order][enough[-1]])) if len(enough) else 1e9
    return trees, thresholds


def _sql_list(numbers) -> str:
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(names, span["kind"] + 1), span["start"].cast("string"), span["end"].cast("string"))), ",")


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"), *train(spark))
