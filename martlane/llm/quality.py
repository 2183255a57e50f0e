"""Quality rules whose cutoffs follow the data.

A document is measured once (words, symbols, repeated lines and passages).
Quantile sketches of the measures are built per language and source and merged
per language, and each group's cutoffs come from its own sketch: a value is an
outlier when it lies more than ``SPREADS`` times as far from the median as the
group's tail quantile on that side. Texts shorter than most of their group get
wider limits, since rates over few words vary more. Quantiles of a handful of rows say little, so each group's are
averaged with those of its language's merged sketch, which weigh as much as ``LANGUAGE_WEIGHT`` documents. Verdicts come
from joining the cutoffs back on language and source.

NULL texts count as empty. NULL languages and sources form groups of their own.
Repeated rows are judged row by row. Extra columns are carried along; the
measures replace columns of the same name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.storage import sent_if_small, stored
from martlane.llm.words import BLANK, with_windows, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
LANGUAGE_WEIGHT = 100
# Share of a group in each tail. Groups with more junk than this would take it for normal.
TAIL = 0.2
SPREADS = 9.0
# Ids of rejected documents up to this many rows (about 16 MB) are sent to every executor.
BROADCAST_ROWS = 1_000_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _rates() -> dict[str, tuple[Column, str | None]]:
    """Rates that are compared within a group, each with the measure that it counts per unit of.

    The first symbol, repeated line or echoed word of a text is free.
    """

    def rate(count: str, per: str) -> tuple[Column, str]:
        return F.greatest(F.col(count) - 1, F.lit(0)) / F.greatest(F.col(per), F.lit(1)), per

    return {
        "word_length": (F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)), None),
        "symbol_rate": rate("n_symbols", "n_words"),
        "repeat_line_rate": rate("n_dup_lines", "n_lines"),
        "echo_rate": rate("n_echoes", "n_words"),
    }


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measures (all long) and the fixed base verdict ``base_failed``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    out = with_windows(out, "_words", WINDOW, "_windows").withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": (F.length(body) - F.regexp_count(body, F.lit(BLANK))).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "n_echoes": F.size(F.filter("_words", lambda w, i: w == F.get(F.col("_words"), i - 1))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    # Only texts with a repeated window sort their windows; equal ones then lie side by side.
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    out = out.withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
    repeated = F.filter(
        "_ordered",
        lambda x, i: (x.h == F.get(F.col("_ordered"), i - 1).h) | (x.h == F.get(F.col("_ordered"), i + 1).h),
    )
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x.at)))
    covered = F.transform(
        "_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), i + 1) - at, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    out = out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return out.withColumn("base_failed", failed).drop("_words", "_lines", "_windows", "_ordered", "_starts")


def cutoffs(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source: median of each rate, accepted distance below and above it, and a short text's words.

    Only documents that pass the base rules shape the cutoffs.
    """
    rates = _rates()
    sizes = ("n_words", "n_lines")
    passed = measured.where(~F.col("base_failed")).select(
        F.col(lang).alias("lang"),
        F.col(source).alias("source"),
        *[c.cast("double").alias(k) for k, (c, _) in rates.items()],
        *[F.col(k).cast("double").alias(k) for k in sizes],
    )
    names = [*rates, *sizes]
    per_source = passed.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in names]
    )
    per_lang = per_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in names]
    )
    joined = per_source.join(per_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def quantile(k: str, q: float) -> Column:
        own, language = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (k, f"lang_{k}"))
        return (F.col("n") * own + LANGUAGE_WEIGHT * language) / (F.col("n") + LANGUAGE_WEIGHT)

    out = [quantile("n_words", TAIL).alias("short_words")]
    for k, (_, per) in rates.items():
        middle = quantile(k, 0.5)
        # What can be told apart at all: a character per word, or one occurrence in a short text.
        least = 1 / F.greatest(quantile(per, TAIL), F.lit(1.0)) if per else F.lit(1.0)
        below = middle if per else F.greatest(SPREADS * (middle - quantile(k, TAIL)), least)
        above = F.greatest(SPREADS * (quantile(k, 1 - TAIL) - middle), least)
        out += [middle.alias(f"{k}_middle"), below.alias(f"{k}_below"), above.alias(f"{k}_above")]
    return joined.select(F.col("lang").alias("cut_lang"), F.col("source").alias("cut_source"), *out)


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with ``kept``: passes the base rules and lies within its group's cutoffs."""
    joined = measured.join(
        limits, F.col(lang).eqNullSafe(F.col("cut_lang")) & F.col(source).eqNullSafe(F.col("cut_source")), "left"
    )
    slack = F.sqrt(F.greatest(F.lit(1.0), F.col("short_words") / F.greatest(F.col("n_words"), F.lit(1))))

    def accepted(k: str, rate: Column) -> Column:
        off = rate - F.col(f"{k}_middle")
        return F.coalesce(off.between(-slack * F.col(f"{k}_below"), slack * F.col(f"{k}_above")), F.lit(True))

    within = reduce(lambda a, b: a & b, [accepted(k, c) for k, (c, _) in _rates().items()])
    return joined.withColumn("kept", ~F.col("base_failed") & within).drop(*limits.columns)


def judged_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row of ``docs``, without its text.

    The measures are stored because the cutoffs and the verdicts both read them.
    """
    measured = stored(measure(docs).drop("text"), "quality")
    return judge(measured, cutoffs(measured))


def filter_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, columns unchanged.

    Rows that share a doc_id go together if one of them fails; rows without one stay.
    """
    judged = judged_documents(docs.select("doc_id", "text", "lang", "source"))
    failed = stored(judged.where(~F.col("kept")).select(F.col("doc_id").alias("_failed")), "rejected")
    failed = sent_if_small(failed, BROADCAST_ROWS)
    return docs.join(failed, docs["doc_id"] == failed["_failed"], "left_anti")
