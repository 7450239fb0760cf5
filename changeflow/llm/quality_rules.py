"""Quality rules whose thresholds are certified on labelled documents.

Each rule rejects a document when one of its statistics exceeds a cutoff. A
cutoff is only used in a stratum where labelled good documents prove, by an
exact binomial test, that it rejects no more than a given share of the good
ones. The confidence is divided by the number of cutoffs tested, so that all
chosen cutoffs hold together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.common import let, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Share of good documents that all rules of a stratum together may reject, and the chance that this fails.
RISK, FAILURE = 0.05, 0.05
#: Statistic in terms of the counts, and the cutoffs that are tested.
RULES: Mapping[str, tuple[str, Sequence[float]]] = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", (0.1, 0.2, 0.3, 0.5, 0.75, 1, 1.5, 2, 3)),
    "mean_word_length": ("try_divide(word_chars, n_words)", (6, 7, 8, 9, 10, 12, 15, 20)),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", (0.05, 0.1, 0.15, 0.2, 0.25)),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", (0.1, 0.2, 0.3, 0.4, 0.5)),
}


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found more than once, windows being told apart by 64-bit hashes."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda e, i: (
            F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False)))))
        gaps = let(F.array_sort(F.transform(again, lambda e: e["i"])), lambda p: F.transform(
            p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))


def statistics(text: Column) -> Column:
    """Counts of a text as a struct: ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    Words are split at ASCII white space, lines at line feeds; lines without a
    word don't count. A null text has none of either.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"), F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), F.size(x["lines"]).cast("long").alias("n_lines"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        _repeat_words(x["words"]).cast("long").alias("n_repeat_words")))


def _log_factorial(n: Column) -> Column:
    """Stirling's series at n + 9, brought back to n + 1; the error is below 1e-9."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    down = F.lit(1.0)
    for i in range(1, 9):
        down = down * (n + i)
    return series - F.log(down)


def binomial_tail(k: Column, n: Column, share: float, terms: int = 1000) -> Column:
    """Probability of at most ``k`` of ``n`` at a chance of ``share``; 1 where ``k`` is no smaller than expected.

    Below the expected count the terms shrink ever faster. What follows the last
    one summed is bounded by a geometric series, so the result never errs low.
    """
    n, k = n.cast("double"), k.cast("double")
    log_top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share))
    ratio = lambda j: j * (1 - share) / ((n - j + 1) * share)  # of the term at j - 1 to the term at j
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    steps = F.when(k >= 1, F.sequence(F.lit(0), (F.least(k, F.lit(float(terms))) - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    added = F.aggregate(steps, start, lambda s, i: F.struct((s["term"] * ratio(k - i)).alias("term"), (s["total"] + s["term"] * ratio(k - i)).alias("total")))
    rest = F.when(k > terms, added["term"] / (1 - ratio(k))).otherwise(0.0)
    return F.when(k >= n * share, 1.0).otherwise(F.least(F.lit(1.0), F.exp(log_top) * (added["total"] + rest)))


def certified_cutoffs(labelled: DataFrame, rules: Mapping[str, tuple[str, Sequence[float]]] = RULES, risk: float = RISK,
                      failure: float = FAILURE) -> DataFrame:
    """Cutoffs by ``stratum, rule`` that reject few good documents and more of the bad ones.

    ``labelled`` has ``stratum, good`` and the counts. Each rule of a stratum may
    reject ``risk`` / number of rules of the good documents. Of the certified
    cutoffs the one with the largest gain of bad over good rejections is chosen;
    a rule without such a cutoff stays unused. Rows with a null label don't count.
    """
    tests = [F.struct(F.lit(name).alias("rule"), F.lit(float(c)).alias("cutoff"), F.coalesce(F.expr(value) > c, F.lit(False)).alias("over"))
             for name, (value, cutoffs) in rules.items() for c in cutoffs]
    rows = labelled.filter("good is not null").select("stratum", "good", F.inline(F.array(*tests)))
    over = F.col("over").cast("int")
    counts = rows.groupBy("stratum", "rule", "cutoff").agg(
        F.count(F.when(F.col("good"), 1)).alias("good"), F.coalesce(F.sum(F.when(F.col("good"), over)), F.lit(0)).alias("good_over"),
        F.count(F.when(~F.col("good"), 1)).alias("bad"), F.coalesce(F.sum(F.when(~F.col("good"), over)), F.lit(0)).alias("bad_over"))
    counts = stored(counts, "cutoff-counts")
    tested = len(tests) * max(counts.select("stratum").distinct().count(), 1)
    gain = F.col("bad_over") / F.greatest("bad", F.lit(1)) - F.col("good_over") / F.greatest("good", F.lit(1))
    passed = counts.filter(binomial_tail(F.col("good_over"), F.col("good"), risk / len(rules)) <= failure / tested)
    best = passed.withColumn("gain", gain).filter("gain > 0").groupBy("stratum", "rule").agg(F.max(F.struct("gain", "cutoff")).alias("best"))
    return best.select("stratum", "rule", F.col("best.cutoff").alias("cutoff"))


def apply_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang",
                label_column: str = "quality") -> DataFrame:
    """Counts and verdict of every document.

    A document fails the base rule with fewer than 20 words or with more than
    30 % of them in repeated windows. It is kept if it passes that and no
    certified rule of its stratum rejects it. ``labels`` has ``id_column`` and
    ``label_column`` (1 good, 0 bad). Strata without enough labels, and a null
    stratum, get the rules that their own labels certify, maybe none.
    """
    counts = docs.select(id_column, F.col(stratum_column).alias("stratum"), statistics(F.col(text_column)).alias("counts"))
    counts = stored(counts.select(id_column, "stratum", "counts.*"), "text-counts")
    marks = labels.select(id_column, (F.col(label_column) == 1).alias("good"))
    chosen = certified_cutoffs(counts.join(marks, id_column))
    limits = stored(chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")), "cutoffs")
    rejected = F.lit(False)
    for name, (value, _) in RULES.items():
        rejected = rejected | F.coalesce(F.expr(value) > F.col("limits")[name], F.lit(False))
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    rows = counts.join(limits.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
    return rows.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
