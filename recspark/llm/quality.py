"""Text statistics of whole documents, and outliers among them by a robust covariance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.text_columns import WHITE_SPACE, windows, words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


def text_statistics(documents: DataFrame) -> DataFrame:
    """The given columns and: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Lines are those with a word; a duplicate equals an earlier one. Repeated
    words lie in windows of three words that the text holds twice or more. A
    null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = documents.withColumns({"_words": words(F.col("text"), WHITE_SPACE), "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": windows("_words", 3),
    })
    # Equal windows stand side by side once sorted; the places of all but single ones are kept.
    placed = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("w"), i.alias("i")))),
    )
    same = "_placed[{0}].w = _placed[{1}].w"
    repeated = F.expr(
        "filter(sequence(0, size(_placed) - 1), k -> (k > 0 and "
        + same.format("greatest(k - 1, 0)", "k") + ") or (k < size(_placed) - 1 and " + same.format("k", "least(k + 1, size(_placed) - 1)") + "))"
    )
    covered = F.expr("size(array_distinct(flatten(transform(_repeated, k -> array(_placed[k].i, _placed[k].i + 1, _placed[k].i + 2)))))")
    return (
        counted.withColumn("_placed", placed)
        .withColumn("_repeated", F.when(F.col("_placed").isNotNull(), repeated))
        .withColumn("n_repeat_words", F.when(F.col("_repeated").isNull(), 0).otherwise(covered).cast("long"))
        .drop("_words", "_lines", "_windows", "_placed", "_repeated")
    )


#: The vector that outliers are sought in: each statistic, and the least spread that it is taken to have.
#: Many sources hardly vary in some of them; without that, their slightest change would be an outlier.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.25),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.25),
}
#: Texts are compared with those of their source in their language (level 0), of their language (1) and with all (2).
GROUP = ["level", "lang", "source"]
#: Texts that a group's covariance rests on at least, four for each feature; with fewer, any text is near its group's mean.
LEAST_FITTED = 4 * len(FEATURES)


def _same_group(left: str, right: str):
    return [F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}")) for name in GROUP]


def _fit(rows: DataFrame) -> DataFrame:
    """Per group: the mean of each feature, the Cholesky factor of their covariance, and n_fitted, the texts they rest on."""
    names = list(FEATURES)
    sums = [F.avg(a).alias(f"mean_{a}") for a in names]
    sums += [F.covar_pop(a, b).alias(f"cov_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    fit = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_fitted"), *sums)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"cov_{a}_{b}") - sum((F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in names[:j]), F.lit(0.0))
            spread = F.lit(FEATURES[a][1] ** 2)
            # Rounding can leave slightly less than nothing of a variance; the least spread stays.
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + spread) if i == j else rest / F.col(f"l_{b}_{b}")
            fit = fit.withColumn(f"l_{a}_{b}", value)
    return fit.select(*GROUP, "n_fitted", *[f"mean_{a}" for a in names], *[f"l_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]])


def _distances(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """The rows with ``distance``, their Mahalanobis distance from their group's mean."""
    names = list(FEATURES)
    joined = rows.alias("r").join(fit.alias("f"), _same_group("r", "f"), "left").select("r.*", *[F.col(f"f.{c}") for c in fit.columns if c not in GROUP])
    for i, a in enumerate(names):
        known = sum((F.col(f"l_{a}_{b}") * F.col(f"z_{b}") for b in names[:i]), F.lit(0.0))
        joined = joined.withColumn(f"z_{a}", (F.col(a) - F.col(f"mean_{a}") - known) / F.col(f"l_{a}_{a}"))
    distance = F.sqrt(sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names), F.lit(0.0)))
    return joined.withColumn("distance", distance).select(*rows.columns, "distance")


def _nearest(rows: DataFrame, share: float) -> DataFrame:
    """The given share of each group's rows, those of least distance."""
    limits = rows.groupBy(*GROUP).agg(F.percentile_approx("distance", share, 1000).alias("limit"))
    near = rows.alias("r").join(limits.alias("s"), _same_group("r", "s")).where("r.distance <= s.limit")
    return near.select("r.*").drop("distance")


def _at_all_levels(rows: DataFrame) -> DataFrame:
    """Each row three times, once for each level of groups that it belongs to."""
    levels = rows.withColumn("level", F.explode(F.array(*map(F.lit, range(3)))))
    return levels.select("level", F.when(F.col("level") < 2, F.col("lang")).alias("lang"), F.when(F.col("level") < 1, F.col("source")).alias("source"), *FEATURES)


def _widen(fit: DataFrame) -> DataFrame:
    """Fits of level 0, with that of the language, or else of all texts, in place of those that rest on too few texts."""
    values = F.struct(*[name for name in fit.columns if name not in GROUP])
    enough = F.col("n_fitted") >= LEAST_FITTED
    own = fit.where("level = 0").select(*GROUP, F.when(enough, values).alias("own"))
    language = fit.where((F.col("level") == 1) & enough).select(F.col("lang").alias("language"), values.alias("wider"))
    every = fit.where("level = 2").select(values.alias("widest"))  # one row
    joined = own.join(F.broadcast(language), F.col("lang").eqNullSafe(F.col("language")), "left").crossJoin(F.broadcast(every))
    return joined.select(*GROUP, F.coalesce("own", "wider", "widest").alias("fit")).select(*GROUP, "fit.*")


def judge_quality(documents: DataFrame, furthest: float = 6.0, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Per document: doc_id, the text statistics, base_failed, distance and kept.

    Texts of under 50 words, or more than half of them repeated, fail at once. Of
    the others, a text is kept if its statistics lie within ``furthest`` of its
    language's and source's usual ones. Those are the mean and covariance of
    the ``share`` of texts for which the covariance has the least determinant:
    starting from the texts nearest the medians, each step fits them and takes
    the nearest anew, which never widens the determinant. Outliers up to a
    quarter of a source therefore don't shift what is usual. Where a source has
    too few texts in a language to tell, its texts are held against all of that
    language, and where these are too few, against all texts.

    Missing languages and sources form groups of their own. Null and wordless
    texts fail. Rows are judged each, repeated or not; an empty table gives an
    empty result. Reads ``doc_id``, ``text``, ``lang`` and ``source``.
    """
    names = list(FEATURES)
    described = text_statistics(documents.select("doc_id", "text", "lang", "source")).drop("text").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    values = {name: F.when(~F.col("base_failed"), F.expr(value)) for name, (value, _) in FEATURES.items()}
    described = described.withColumns(values).checkpoint()
    passed = _at_all_levels(described.where("not base_failed"))
    medians = passed.groupBy(*GROUP).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in names])
    plain = {f"l_{a}_{b}": F.lit(FEATURES[a][1] if a == b else 0.0) for i, a in enumerate(names) for b in names[: i + 1]}
    fit = medians.withColumns(plain).checkpoint()
    for _ in range(steps):
        fit = _fit(_nearest(_distances(passed, fit), share)).checkpoint()
    judged = _distances(described.withColumn("level", F.lit(0)), _widen(fit))
    kept = ~F.col("base_failed") & (F.col("distance") <= furthest)
    return judged.withColumn("kept", F.coalesce(kept, F.lit(False))).drop(*GROUP, *names)
