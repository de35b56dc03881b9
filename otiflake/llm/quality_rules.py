"""Quality rules for documents: fixed limits, then robust multivariate outliers.

The outlier test estimates centre and covariance of a vector of text
statistics for each language and source by minimum covariance determinant
(small groups are judged by the fit of their language, or of all documents):
starting from medians, it repeatedly refits on the documents nearest to the
last fit, and rejects documents by their Mahalanobis distance.  Everything is
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otiflake.functions import broadcast_if_small
from otiflake.llm.shared import let, pin

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Share of a group's documents that the covariance is fitted to, and refits.
SUBSET, REFITS = 0.75, 3
# Median of the chi-squared distribution with as many degrees of freedom as
# there are statistics (4), to scale distances; the limit is its 1 - 1e-9 quantile.
CHI2_MEDIAN, CHI2_LIMIT = 3.357, 48.0
# Groups below this size are judged by a wider group's fit.
LEAST_DOCS = 50
# A group is an array: language and source, language alone, or nothing for all documents.
GROUP = ["fit_group"]
# Smallest standard deviation that a fit may claim of each statistic: word
# length, share of symbols, of repeated lines and of repeated words.
FLOORS = [0.03, 0.03, 0.05, 0.05]
# Groups up to which their fits, some 200 bytes each, are sent to every task.
SENT_GROUPS = 50_000


def _repeat_words(words: Column) -> Column:
    """Number of words in three-word windows that a text holds twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(starts, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")))

    def repeated(ordered: Column) -> Column:
        same = lambda v, k: F.coalesce(v["h"] == F.get(ordered, k - 1)["h"], F.lit(False)) | F.coalesce(v["h"] == F.get(ordered, k + 1)["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, same), lambda v: v["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    count = let(F.array_sort(windows), lambda ordered: let(repeated(ordered), covered))
    return F.when(F.size(words) >= 4, count).otherwise(0)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of each text: words, their characters, symbols, repeated lines, repeated words.

    Words are separated by ASCII white space.  A null text counts as empty.
    Existing columns of the counts' names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    by_word = lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeat_words(w).alias("n_repeat_words"))
    counted = docs.drop(*COUNTS).withColumns(
        {
            "_words": let(words, by_word),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    )
    counts = [F.col(f"_words.{c}").cast("long").alias(c) if c not in ("n_symbols", "n_dup_lines") else F.col(c) for c in COUNTS]
    return counted.select(*[c for c in docs.columns if c not in COUNTS], *counts)


def _vector() -> list[Column]:
    """The transformed statistics; those of short texts are drawn towards typical values."""
    n = F.col("n_words") + 50
    return [
        F.log((F.col("word_chars") + 250) / n),
        F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 250)),
        F.sqrt(F.col("n_dup_lines") / n),
        F.col("n_repeat_words") / n,
    ]


def _fit(vectors: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group, one small row a group."""
    p = range(len(FLOORS))
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in p]
    covs = [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in p for j in range(i + 1)]
    fit = vectors.groupBy(*GROUP).agg(*means, *covs)
    for i in p:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            fit = fit.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(FLOORS[i] ** 2 / 2))) if i == j else rest / F.col(f"l{j}{j}"))
    return fit.drop(*[f"c{i}{j}" for i in p for j in range(i + 1)])


def _with_groups(rows: DataFrame, groups: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """Rows with what a stored table says of their group.

    The rows of a large group must not gather in one task.  They stay where they are
    while the table is small; beyond that, the joined rows are stored, so that what
    is computed of a group next starts in all the tasks that hold its rows.
    """
    n = groups.count()
    joined = rows.join(broadcast_if_small(groups, n, SENT_GROUPS), key, how)
    return joined if n <= SENT_GROUPS else pin(joined, "quality-rows")


def _with_distance(vectors: DataFrame, fit: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis ``distance`` from the centre of its group."""
    out = _with_groups(vectors, fit, GROUP, "left")
    for i in range(len(FLOORS)):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FLOORS))), F.lit(0.0))
    extra = [c for c in fit.columns if c not in GROUP]
    return out.withColumn("distance", distance).drop(*extra, *[f"z{i}" for i in range(len(FLOORS))])


def judging_groups(counted: DataFrame) -> DataFrame:
    """For each language and source, the group whose fit judges it and the groups whose fits it enters.

    The first has at least ``LEAST_DOCS`` documents that pass the base rules,
    unless all documents together have fewer.
    """
    sizes = pin(counted.groupBy("lang_group", "source_group").agg(F.count_if(~F.col("base_failed")).alias("n")), "quality-sizes")
    languages = pin(sizes.groupBy("lang_group").agg(F.sum("n").alias("n_lang"), F.min("n").alias("n_least")), "quality-languages")
    any_small = not languages.where(F.col("n_lang") < LEAST_DOCS).isEmpty()
    own, language, everything = F.array("lang_group", "source_group"), F.array("lang_group"), F.array().cast("array<string>")
    large, large_language = F.col("n") >= LEAST_DOCS, F.col("n_lang") >= LEAST_DOCS
    judge = F.when(large, own).when(large_language, language).otherwise(everything)
    enters = F.array(F.when(large, own), F.when(large_language & (F.col("n_least") < LEAST_DOCS), language), F.when(F.lit(any_small), everything))
    return pin(sizes.join(languages, "lang_group").select("lang_group", "source_group", judge.alias(GROUP[0]), F.array_compact(enters).alias("enters")), "quality-groups")


def fit_groups(counted: DataFrame, groups: DataFrame) -> DataFrame:
    """The robust fit of each of the ``groups`` that judge, from documents with their counts.

    Starts at the documents within the middle of every statistic and refits on
    the nearest ``SUBSET`` of each group.  ``scale`` turns distances into those
    of a normal distribution.
    """
    x = [f"x{i}" for i in range(len(FLOORS))]
    entered = _with_groups(counted.where("not base_failed"), groups.select("lang_group", "source_group", "enters"), ["lang_group", "source_group"])
    vectors = pin(entered.select(F.explode("enters").alias(GROUP[0]), *[c.alias(n) for n, c in zip(x, _vector())]), "quality-vectors")
    middle = vectors.groupBy(*GROUP).agg(*[F.percentile_approx(c, F.array(F.lit(0.1), F.lit(0.9))).alias(f"q{c}") for c in x])
    middle = pin(middle, "quality-middles")
    inside = F.lit(True)
    for c in x:
        inside = inside & F.col(c).between(F.col(f"q{c}")[0], F.col(f"q{c}")[1])
    fit = pin(_fit(_with_groups(vectors, middle, GROUP).where(inside).select(*GROUP, *x)), "quality-fit")
    for _ in range(REFITS):
        apart = _with_distance(vectors, fit)
        # Stored, so that its size is known and the documents of a large group need not meet in one task.
        near = pin(apart.groupBy(*GROUP).agg(F.percentile_approx("distance", F.lit(SUBSET), F.lit(1000)).alias("cut")), "quality-cuts")
        fit = pin(_fit(_with_groups(apart, near, GROUP).where("distance <= cut").select(*GROUP, *x)), "quality-fit")
    middle_distance = _with_distance(vectors, fit).groupBy(*GROUP).agg(F.percentile_approx("distance", F.lit(0.5), F.lit(1000)).alias("half"))
    return pin(fit.join(middle_distance, GROUP).withColumn("scale", F.lit(CHI2_MEDIAN) / F.greatest("half", F.lit(CHI2_MEDIAN))).drop("half"), "quality-fit")


def _group() -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(g) for c, g in zip(("lang", "source"), ("lang_group", "source_group"))]


def quality_rules(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Judge each row of ``docs`` (``text``, ``lang``, ``source``): counts, ``base_failed``, ``distance``, ``kept``.

    ``base_failed``: under 50 words, or more than half of them in repeated
    three-word windows.  The rest is kept unless its statistics lie far outside
    those of its language and source, of its language where these have under
    ``LEAST_DOCS`` documents, or of all where the language has.  ``carry`` names the input columns to
    return (default: all); columns that clash with the results are replaced.

    Null and empty texts fail the base rules.  Null languages and sources are
    groups of their own.  Repeated rows are judged alike and all returned.
    """
    results = [*COUNTS, "base_failed", "distance", "kept"]
    carried = [c for c in (docs.columns if carry is None else carry) if c not in results]
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    inputs = docs.select(*[F.col(c).alias(f"in_{c}") for c in carried], "text", "lang", "source")
    counted = pin(text_statistics(inputs).drop("text").select("*", failed.alias("base_failed"), *_group()), "quality-counts")
    groups = judging_groups(counted)
    fit = fit_groups(counted, groups)
    x = [c.alias(f"x{i}") for i, c in enumerate(_vector())]
    grouped = _with_groups(counted.select("*", *x), groups.drop("enters"), ["lang_group", "source_group"])
    judged = _with_groups(_with_distance(grouped, fit.drop("scale")), fit.select(*GROUP, "scale"), GROUP, "left")
    distance = F.col("distance") * F.col("scale")
    kept = ~F.col("base_failed") & F.coalesce(distance <= CHI2_LIMIT, F.lit(True))
    return judged.select(*[F.col(f"in_{c}").alias(c) for c in carried], *COUNTS, "base_failed", distance.alias("distance"), kept.alias("kept"))
