"""Quality rules: a table of thresholds compiled into Spark expressions.

Every measure is a built-in expression over the whole text, so a rule set runs
as one projection beside the scan: no shuffle and no user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.llm.common import whole_row, words

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "a", "is", "that", "it", "was", "for", "on", "with", "as", "be", "by",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "qui", "dans", "est", "pour", "du", "au",
    "der", "die", "und", "das", "ist", "ein", "eine", "zu", "den", "mit", "von", "nicht", "im", "auf", "sich",
    "el", "y", "los", "las", "por", "con", "no", "una", "su", "para", "se", "del", "es", "lo",
)
#: The languages of these words; texts in others have none of them.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [least, most]; None leaves that side open.

    Ratios of short texts say little, so a rule can apply from a number of words on. With
    ``languages``, it applies to texts in these and to those whose language isn't known.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    languages: tuple[str, ...] = ()


#: Applied after the base test of ``judge``, which no rule table can switch off.
DEFAULT_RULES = (
    Rule("odd_word_length", "mean_word_chars", least=2, most=15),
    Rule("many_symbols", "symbol_ratio", most=0.25),
    Rule("few_stop_words", "stop_word_ratio", least=0.02, from_words=40, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "repeated_line_ratio", most=0.40, from_words=40),
    Rule("shouted_lines", "shouted_line_ratio", most=0.50),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def _spans(left: Column, right: Column) -> Column:
    """Hashes of neighbouring spans, from the hashes of their two parts."""
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per input row: the row itself as ``document``, then its measures.

    Null texts count as empty; all their measures are 0. A word in several
    repeated windows counts once. Windows of five words are compared by a
    64-bit hash. Repeated rows are measured alike. ``language`` comes from the column ``lang``,
    without a region such as the US in en-US; it is null where there is no such column.
    """
    n = F.col("n_words")
    pairs, starts, lines = F.col("pairs"), F.col("starts"), F.col("lines")
    stop = [w for s in STOP_WORDS for w in (s, s.capitalize())]
    step = docs.select(whole_row(docs), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    step = step.select("document", "text", words(F.col("text")).alias("words"),
                       F.filter(F.split("text", "\n", -1), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    step = step.select("*", F.size("words").cast("long").alias("n_words"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Windows of five grow from the words' hashes: spans of two words, of four, then of five.
    size = F.size("hashes")
    step = step.withColumn("twos", _spans(F.col("hashes"), F.slice("hashes", 2, size)))
    step = step.withColumn("windows", F.slice(
        _spans(_spans(F.col("twos"), F.slice("twos", 3, size)), F.slice("hashes", WINDOW, size)),
        1, F.greatest(size - (WINDOW - 1), F.lit(0))))
    # Most texts repeat no window; only the others pay for sorting windows with their places.
    step = step.withColumn("pairs", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(
        F.array().cast("array<struct<h:bigint,i:int>>")))
    step = step.withColumn("starts", F.sort_array(F.transform(
        F.filter(pairs, lambda p, k: F.coalesce(p["h"] == F.get(pairs, k - 1)["h"], F.lit(False))
                 | F.coalesce(p["h"] == F.get(pairs, k + 1)["h"], F.lit(False))), lambda p: p["i"])))
    covered = F.aggregate(
        F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    step = step.select(
        "document", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(lines, lambda s: (s == F.upper(s)) & (s != F.lower(s)))).cast("long").alias("n_shouted_lines"))
    language = (F.lower(F.substring_index(F.col("document").getField("lang").cast("string"), "-", 1))
                if "lang" in docs.columns else F.lit(None).cast("string"))
    return step.select(
        "*", language.alias("language"), _ratio(F.col("word_chars"), n).alias("mean_word_chars"),
        _ratio(F.col("n_symbols"), n).alias("symbol_ratio"),
        _ratio(F.col("n_stop_words"), n).alias("stop_word_ratio"),
        _ratio(F.col("n_repeat_words"), n).alias("repeated_word_ratio"),
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_line_ratio"),
        _ratio(F.col("n_shouted_lines"), F.col("n_lines")).alias("shouted_line_ratio"))


def broken(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured row breaks, in the order of the table."""
    tests = []
    for r in rules:
        m = F.col(r.measure)
        bad = F.lit(False)
        if r.least is not None:
            bad = bad | (m < r.least)
        if r.most is not None:
            bad = bad | (m > r.most)
        if r.languages:
            bad = bad & F.coalesce(F.col("language").isin(*r.languages), F.lit(True))
        tests.append(F.when(bad & (F.col("n_words") >= r.from_words), F.lit(r.name)))
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """``measure`` plus ``base_failed``, ``broken_rules`` and ``kept``."""
    m = measure(docs, text)
    # Whole numbers decide the base rule on repeats, so a ratio of exactly one fifth passes.
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (m.withColumn("base_failed", base).withColumn("broken_rules", broken(rules))
             .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with the columns they came with."""
    judged = judge(docs, rules, text)
    # A plain filter would be pushed below the measures, and each of them worked out many times over.
    kept = judged.select(F.explode_outer(F.array(F.when(F.col("kept"), F.col("document")))).alias("document"))
    return kept.where(F.col("document").isNotNull()).select("document.*")
