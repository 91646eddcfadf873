"""Quality rules with thresholds that adapt to each language and source.

Every document is measured; the measures of each language and source are summarised in
mergeable quantile sketches; and a document is dropped when a measure lies far above what is
usual where it comes from. What is usual is read from the lower part of a distribution, which
stays clean when up to three quarters of a source are bad. The fewer documents a source has, the
more its language counts.
Everything is built-in Spark functions; a source is summarised on each partition before its
sketches are merged, so one with most of the corpus is no hot spot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshop.llm.tables import as_input, staged

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A measure is too high above median + ``spreads`` x (25th percentile - 10th percentile).

    The spread counts as ``least_spread`` at least, so a source that hardly varies does not
    lose documents over small differences. The median counts as two spreads above the 25th
    percentile at most, so bad documents do not raise it even where they are the majority.
    """

    measure: str
    spreads: float
    least_spread: float


RULES = (
    Rule("symbol_share", 6, 0.01),
    Rule("capital_share", 6, 0.04),
    Rule("duplicate_line_share", 6, 0.1),
    Rule("word_length", 8, 0.5),
    Rule("echo_share", 6, 0.05),
)
LANGUAGE_ROWS = 30
SKETCH_SIZE = 400

# Hashes of the runs of eight words, in text order, built from hashes of four-word runs.
_WINDOWS = f"slice(transform(_fours, (h, i) -> xxhash64(h, get(_fours, i + 4))), 1, greatest(size(_words) - {WINDOW - 1}, 0))"

# Sorting (hash, position) brings equal windows together; their positions, in text order again,
# cover the words from each window's start to its end or to the next window's start.
_REPEATED_WORDS = f"""
    aggregate(array(sort_array(transform({_WINDOWS}, (h, i) -> struct(h, i)))), 0L, (x, sorted) ->
      aggregate(
        sort_array(transform(
          filter(sorted, (s, j) -> coalesce(get(sorted, j - 1).h = s.h, false) or coalesce(get(sorted, j + 1).h = s.h, false)),
          s -> s.i)),
        struct(0L as words, cast(-{WINDOW} as int) as last),
        (a, i) -> struct(a.words + least({WINDOW}, i - a.last) as words, i as last),
        a -> a.words))"""


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and shares the rules use to every row; a NULL text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in 8-word windows found twice or more), and
    the measures named in RULES. Input columns with one of these names are replaced.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(r.measure for r in RULES)]
    return (
        documents.select(as_input(documents, measures), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
        .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_pairs", F.expr("zip_with(_hashes, slice(_hashes, 2, size(_hashes)), (a, b) -> xxhash64(a, b))"))
        .withColumn("_fours", F.expr("zip_with(_pairs, slice(_pairs, 3, size(_pairs)), (a, b) -> xxhash64(a, b))"))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.size(F.array_distinct("_fours")) < F.size("_fours"), F.expr(_REPEATED_WORDS))
                .otherwise(F.lit(0)).cast("long"),
            "_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")),
            "_n_lines": F.size("_lines"),
            "_echoes": F.size(F.expr("filter(_hashes, (h, i) -> h = get(_hashes, i + 1))")),
        })
        .withColumns({
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "capital_share": F.col("_capitals") / F.greatest("word_chars", F.lit(1)),
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
            "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
            "echo_share": F.col("_echoes") / F.greatest("n_words", F.lit(1)),
        })
        .select("_input.*", *measures)
    )


def thresholds(measured: DataFrame, rules: tuple[Rule, ...] = RULES, language_rows: int = LANGUAGE_ROWS) -> DataFrame:
    """The highest accepted value of every rule's measure per (lang, source), from documents that
    passed the basic checks.

    Each source has a quantile sketch per measure. Its median and spread are averaged with those
    of the sketch merged over its language, weighted by its documents and, for the language,
    as ``language_rows`` documents.
    """
    names = [r.measure for r in rules]
    sketches = staged(
        measured.filter("not base_failed").groupBy("lang", "source").agg(
            F.count("*").alias("n"),
            *(F.expr(f"kll_sketch_agg_double({m}, {SKETCH_SIZE})").alias(m) for m in names)), "quality")
    languages = sketches.groupBy("lang").agg(*(F.expr(f"kll_merge_agg_double({m})").alias(f"all_{m}") for m in names))

    def highest(rule: Rule, sketch: str) -> str:
        low, quarter, middle = (f"kll_sketch_get_quantile_double({sketch}, {q}D)" for q in (0.1, 0.25, 0.5))
        spread = f"greatest({quarter} - {low}, {rule.least_spread})"
        return f"(least({middle}, {quarter} + 2 * {spread}) + {rule.spreads} * {spread})"

    def limit(rule: Rule) -> str:
        own, language = highest(rule, rule.measure), highest(rule, f"all_{rule.measure}")
        return f"(n * {own} + {language_rows} * {language}) / (n + {language_rows}) as max_{rule.measure}"

    return sketches.alias("s").join(languages.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang"))).selectExpr(
        "s.lang", "s.source", *map(limit, rules))


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that ``measure`` gave, with their lang and source.

    A document fails the basic checks with under 20 words or with over 30 % of its words in
    repeated windows. Of the others, those above a threshold of their language and source are
    not kept. NULL languages and sources are groups of their own. An empty table gives an empty
    result; repeated rows are judged alike.
    """
    measured = staged(
        measured.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")), "quality")
    limits = thresholds(measured, rules)
    within = F.expr(" and ".join(f"{r.measure} <= t.max_{r.measure}" for r in rules))
    return (
        measured.alias("m")
        .join(limits.alias("t"), F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source")), "left")
        .select(*(f"m.{c}" for c in measured.columns if c != "kept"), (~F.col("m.base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
    )
