"""Text statistics, plain quality rules, and robust multivariate outliers.

Documents of one language and source should look alike. Each group's centre and scatter are
estimated from its most regular documents only (minimum covariance determinant): starting from
medians, concentration steps keep the documents nearest to the current centre and re-estimate,
which can only shrink the determinant of the covariance. Documents whose Mahalanobis
distance is far beyond that of the group's bulk are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from libris.llm.columns import bind, positions
from libris.session import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
PHRASE = 8

#: The transformed statistics, in the order of the matrices, with the least spread that each is
#: taken to have. The floor keeps a statistic that is constant in the bulk from condemning
#: every document that differs in it at all.
FEATURES = ("log_length", "word_length", "symbols", "repeated_lines", "repeated_words")
FLOORS = (0.5, 0.12, 0.08, 0.10, 0.10)

#: Share of a group that the estimates rest on.
BULK = 0.75
STEPS = 6
#: Every group's estimates are those of its own documents and of so many average ones of the whole.
BORROWED = 50
#: Normal quantile of the distance beyond which a document is rejected (one in a billion).
CUT_QUANTILE = 6.0


def _chi_square(quantile: float, dimensions: int = len(FEATURES)) -> float:
    """Chi-square value at a normal quantile (Wilson-Hilferty)."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + quantile * math.sqrt(spread)) ** 3


def _repeated_words(tokens: Column) -> Column:
    """Words inside phrases of ``PHRASE`` words that occur at least twice in the text."""

    def covered(phrases: Column) -> Column:
        ordered = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            def repeated(pair: Column, i: Column) -> Column:
                return ((F.get(pairs, i - 1)["h"] == pair["h"]) | (F.get(pairs, i + 1)["h"] == pair["h"]))

            flagged = F.transform(pairs, lambda p, i: F.when(F.coalesce(repeated(p, i), F.lit(False)), p["i"]))
            return F.sort_array(F.array_compact(flagged))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda s, i: F.least(F.coalesce(F.get(at, i + 1) - s, F.lit(PHRASE)), F.lit(PHRASE)))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        counted = bind(bind(ordered, starts), total)
        return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), F.lit(0).cast("long")).otherwise(counted)

    hashes = bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.transform(
        positions(1, F.size(h) - PHRASE + 1), lambda i: F.xxhash64(F.slice(h, i, PHRASE))))
    return bind(hashes, covered)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of every document; all 0 for a null text.

    n_words and word_chars (code points) of words between white space, n_symbols of
    ``#*$%&|<>``, n_lines with a word, n_dup_lines equal to an earlier one, n_repeat_words inside
    phrases that recur in the text.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = documents.select("doc_id", "lang", "source", text.alias("text"), tokens.alias("tokens"),
                             lines.alias("lines"))
    return parts.select(
        "doc_id", "lang", "source", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("tokens")).alias("n_repeat_words"))


def _features(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    columns = (F.log(words), F.log(F.greatest("word_chars", F.lit(1)) / words), F.sqrt(F.col("n_symbols") / words),
               F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), F.sqrt(F.col("n_repeat_words") / words))
    return stats.withColumn("x", F.array(*columns))


# The estimates below are written as SQL text: they hold hundreds of small terms, and a text is
# handed to Spark at once.

_DIMS = range(len(FEATURES))
_PAIRS = [(i, j) for i in _DIMS for j in range(i + 1)]
_MEANS, _COVARIANCES = [f"m_{i}" for i in _DIMS], [f"c_{i}_{j}" for i, j in _PAIRS]

#: How much a group's own estimates count beside those over all documents.
_SHARE = f"(members / (members + {BORROWED}))"


def _beside_overall(estimates: DataFrame, columns: list[str]) -> DataFrame:
    """Every group's row with the values over all documents, which the row without a group holds, as ``all_*``.

    There is one row per group, so one task reads them.
    """
    overall = [f"max(if(`group` IS NULL, {c}, NULL)) OVER () AS all_{c}" for c in columns]
    return estimates.selectExpr("*", *overall).where("`group` IS NOT NULL")


def _drawn(column: str) -> str:
    """A group's value, drawn towards the one over all documents."""
    return f"{_SHARE} * coalesce({column}, all_{column}) + (1 - {_SHARE}) * all_{column}"


def _whitening() -> list[str]:
    """From covariances ``c_i_j`` to the matrix that makes distances Euclidean.

    That matrix is the inverse ``w_i_j`` of the covariance's Cholesky factor ``l_i_j``. Later
    entries refer to earlier ones by name.
    """
    out = []
    for i, j in _PAIRS:
        rest = f"c_{i}_{j}" + "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j))
        floor = FLOORS[i] ** 2
        out.append(f"sqrt(greatest({rest} + {floor}D, {floor / 100}D)) AS l_{i}_{i}" if i == j
                   else f"({rest}) / l_{j}_{j} AS l_{i}_{j}")
    for i, j in sorted(_PAIRS, key=lambda pair: pair[0] - pair[1]):
        total = " + ".join(f"l_{i}_{k} * w_{k}_{j}" for k in range(j, i))
        out.append(f"-({total}) / l_{i}_{i} AS w_{i}_{j}" if total else f"1 / l_{i}_{i} AS w_{i}_{i}")
    return out


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` under the joined estimates."""
    rows = [" + ".join(f"w_{i}_{j} * (x[{j}] - m_{j})" for j in range(i + 1)) for i in _DIMS]
    return F.expr(" + ".join(f"({row}) * ({row})" for row in rows))


def _drawn_estimates(moments: DataFrame) -> DataFrame:
    """Whitening from each group's mean and covariance, as if ``BORROWED`` documents of the whole were in the group."""
    apart = [f"(coalesce(m_{i}, all_m_{i}) - all_m_{i})" for i in _DIMS]
    means = [f"{_drawn(m)} AS {m}" for m in _MEANS]
    covariances = [f"{_drawn(f'c_{i}_{j}')} + {_SHARE} * (1 - {_SHARE}) * {apart[i]} * {apart[j]} AS c_{i}_{j}" for i, j in _PAIRS]
    drawn = _beside_overall(moments, _MEANS + _COVARIANCES).selectExpr("`group`", *means, *covariances)
    return drawn.selectExpr("`group`", *_MEANS, *_whitening()).select("group", *_MEANS, *[f"w_{i}_{j}" for i, j in _PAIRS])


def _per_group(rows: DataFrame, *values: str) -> DataFrame:
    """Aggregates of every group and, in a row without a group, of all documents."""
    return rows.rollup("group").agg(*[F.expr(value) for value in values])


def _first_estimates(features: DataFrame) -> DataFrame:
    """Medians and the spread around them, statistic by statistic."""
    medians = materialize(_per_group(
        features, "count(*) AS members", *[f"percentile_approx(x[{i}], 0.5) AS m_{i}" for i in _DIMS]))
    around = features.join(medians.drop("members"), "group").selectExpr("`group`", *[f"abs(x[{i}] - m_{i}) AS a_{i}" for i in _DIMS])
    spread = _per_group(around, *[f"percentile_approx(a_{i}, 0.5) AS s_{i}" for i in _DIMS])
    normal = 1.4826  # a normal deviation over its median absolute deviation
    covariances = [f"{f'pow(s_{i} * {normal}D, 2)' if i == j else '0D'} AS c_{i}_{j}" for i, j in _PAIRS]
    both = medians.join(spread.withColumnRenamed("group", "same"), F.col("group").eqNullSafe(F.col("same")))
    return _drawn_estimates(both.selectExpr("`group`", "members", *_MEANS, *covariances))


def robust_distances(features: DataFrame) -> DataFrame:
    """Add ``distance``, comparable with chi-square values, to rows of ``group`` and ``x``.

    Every concentration step reads the small table of statistics twice: for the distance that
    encloses the bulk of each group, and for mean and covariance inside it. All estimates of a
    group are drawn towards those over all documents, the more the smaller the group is.
    """
    estimates = materialize(_first_estimates(features))
    for _ in range(STEPS):
        distances = features.join(estimates, "group").select("group", "x", _distance().alias("d"))
        limits = _beside_overall(_per_group(distances, "count(*) AS members", f"percentile_approx(d, {BULK}) AS limit"), ["limit"])
        # A group without any document inside keeps its row, and takes all its estimates from the whole.
        inside = distances.join(limits.selectExpr("`group`", f"{_drawn('limit')} AS limit"), "group").selectExpr(
            "`group`", *[f"if(d <= limit, x[{i}], NULL) AS x_{i}" for i in _DIMS])
        moments = _per_group(inside, "count(x_0) AS members", *[f"avg(x_{i}) AS m_{i}" for i in _DIMS],
                             *[f"covar_pop(x_{i}, x_{j}) AS c_{i}_{j}" for i, j in _PAIRS])
        estimates = materialize(_drawn_estimates(moments))
    measured = features.join(estimates, "group").withColumn("d", _distance())
    # Scatter of the bulk alone is too small; its median distance shows by how much.
    scale = f"least(1D, {_chi_square(0.0)}D / greatest(percentile_approx(d, 0.5), 1e-9D)) AS scale"
    scales = _beside_overall(_per_group(measured, "count(*) AS members", scale), ["scale"])
    return measured.join(scales.selectExpr("`group`", f"{_drawn('scale')} AS scale"), "group").withColumn(
        "distance", F.expr("d * scale")).select(*features.columns, "distance")


def judge_quality(documents: DataFrame) -> DataFrame:
    """Judge every document: plain rules first, then the robust distance within its group.

    Reads doc_id, text, lang and source; other columns are ignored. Returns one row per document
    with the counts of ``text_statistics``, base_failed (under 20 words, or over 30% of the words
    in recurring phrases), distance (null when base_failed) and kept. A null language or source
    is a value of its own. Small groups are judged mostly by what is usual in the whole.
    """
    stats = materialize(text_statistics(documents))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = stats.withColumn("base_failed", failed)
    passed = judged.where(~F.col("base_failed"))
    features = materialize(_features(passed.withColumn("group", F.to_json(F.struct("lang", "source")))).select("doc_id", "group", "x"))
    distances = robust_distances(features).select("doc_id", "distance")
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= _chi_square(CUT_QUANTILE))
    return judged.join(distances, "doc_id", "left").withColumn("kept", kept).drop("lang", "source")
