"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of the text and the range in which it must lie. The
measures are Spark column expressions and the rules become one boolean column,
so the whole table is evaluated in a single pass without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \\t\\n\\x0B\\f\\r"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on are this have from at or an not "
    "le la les des du et un une est que qui dans pour par sur au de en ne pas ce il elle avec "
    "der die das und ist ein eine nicht zu den von mit auf für im dem sich auch als "
    "el los las y una por con para del se es no lo su al como más"
).split()


class Rule(NamedTuple):
    """``measure`` must lie in [low, high] in texts of at least ``from_words`` words."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


#: Limits set so that ordinary prose in the four languages passes with room to spare.
RULES = (
    Rule("word_length", "mean_word_chars", 2, 14),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.05, from_words=50),
    Rule("repeated_lines", "repeated_line_ratio", high=0.4, from_words=50),
)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of a text that the rules build on; a null text counts as empty.

    ``words`` are runs of anything but ASCII white space. n_repeat_words counts the
    words that lie in a window of five which occurs twice or more; windows are
    compared by 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return {
        "words": words,
        "lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
    }


def _repeated_places(sorted_windows: str) -> Column:
    """Places of the windows whose hash occurs again, from (hash, place) pairs in order."""
    pairs = F.col(sorted_windows)
    same = F.zip_with(
        F.slice(pairs, 1, F.size(pairs) - 1),
        F.slice(pairs, 2, F.size(pairs) - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(same))))


def _covered_words(places: Column) -> Column:
    """Words in windows of five at sorted places: each adds those up to the next, five at most."""
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(5), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def with_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to documents.

    The base test rejects texts of fewer than 10 words and those in which more than
    a fifth of the words lie in repeated five-word windows. A rule whose measure is
    undefined (no words, no lines) doesn't reject. A null text counts as empty. Every
    row is judged by itself, so repeated rows get the same verdict. Columns that the
    documents already have under a name added here are replaced.
    """
    text = F.col("text")
    own = [c for c in docs.columns if c not in _ADDED]
    base = text_measures(text)
    split = docs.select(*own, *(c.alias(f"_{k}") for k, c in base.items()))
    n_words = F.size("_words").cast("long")
    stop_words = F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))
    counted = split.select(
        *own,
        n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_n_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        F.size(stop_words).alias("_n_stop"),
        F.when(
            n_words >= 6,
            F.transform(
                F.sequence(F.lit(1), F.size("_words") - 4),
                lambda i: F.xxhash64(F.slice("_words", i, 5)),
            ),
        ).alias("_windows"),
    )
    # only texts that repeat a window pay for sorting and pairing
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = counted.withColumn("_sorted", F.when(repeats, F.sort_array(pairs))).drop("_windows")
    repeated = F.when(F.col("_sorted").isNotNull(), _covered_words(_repeated_places("_sorted"))).otherwise(0)
    measured = placed.withColumn("n_repeat_words", repeated.cast("long"))
    measures = {
        "mean_word_chars": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "stop_word_ratio": F.try_divide("_n_stop", "n_words"),
        "repeated_line_ratio": F.try_divide("n_dup_lines", "_n_lines"),
    }
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    broken = F.array_compact(F.array(*(F.when(_breaks(r, measures[r.measure]), F.lit(r.name)) for r in rules)))
    return measured.select(
        *own,
        *_COUNTS,
        failed.alias("base_failed"),
        broken.alias("failed_rules"),
        (~failed & (F.size(broken) == 0)).alias("kept"),
    )


def _breaks(rule: Rule, measure: Column) -> Column:
    outside = F.lit(False)
    if rule.low is not None:
        outside = outside | (measure < rule.low)
    if rule.high is not None:
        outside = outside | (measure > rule.high)
    return outside & (F.col("n_words") >= rule.from_words)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ADDED = {*_COUNTS, "base_failed", "failed_rules", "kept", "_words", "_lines", "_n_symbols", "_n_lines", "_n_stop", "_windows", "_sorted"}
