"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one ratio of a document. ``quality_report`` turns the table into plain column
expressions, so a rule is added or changed by editing a row, and no user function runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a and are as at be by for from in is it of on or that the this to was were with
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
au avec ce dans de des du en est et la le les par pas pour que qui sur un une
al con de del el en es la las lo los no para por que se su un una y
""".split()


class Rule(NamedTuple):
    """Documents outside ``least`` to ``most`` of a metric are dropped; None leaves a side open."""

    metric: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word_chars", 2, 12),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.05, None),
    Rule("duplicate_line_share", None, 0.5),
    Rule("upper_case_share", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """``body`` applied to a value that is computed once, also where the body uses it in a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    The windows are sorted with their positions, so that equal ones are neighbours.
    """
    n = F.size(words)
    windows = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.concat_ws(
        " ", F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)))

    def covered(ordered: Column) -> Column:
        def repeats(item: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)["window"]
            after = F.get(ordered, i + 1)["window"]
            return F.coalesce(item["window"] == before, F.lit(False)) | F.coalesce(
                item["window"] == after, F.lit(False))

        starts = F.transform(F.filter(ordered, repeats), lambda item: item["start"])
        return F.size(F.array_distinct(F.flatten(F.transform(
            starts, lambda i: F.array(i, i + 1, i + 2)))))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda window, i: F.struct(
            window.alias("window"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _let(ordered, covered))

    return F.when(n < 4, 0).otherwise(_let(windows, count))


def verdict(rules: tuple[Rule, ...]) -> Column:
    """True where every rule holds."""
    checks = [F.col(r.metric) >= r.least for r in rules if r.least is not None]
    checks += [F.col(r.metric) <= r.most for r in rules if r.most is not None]
    kept = F.lit(True)
    for check in checks:
        kept = kept & check
    return kept


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The metrics of every document and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under
    50 words, or over half of them in repeated three-word windows), kept, and the ratios that the
    rules bound. A null text has no words and fails. Repeated rows are judged alike, an empty table
    gives an empty result, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    letters = F.greatest(F.regexp_count(text, F.lit(r"\p{L}")), F.lit(1))
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return (docs.select("doc_id", text.alias("text"), _words(text).alias("words"),
                        lines.alias("lines"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
                    .alias("n_dup_lines"),
                    _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
                    F.size("lines").alias("n_lines"),
                    (F.regexp_count("text", F.lit(r"\p{Lu}")) / letters).alias("upper_case_share"),
                    F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS)))
                    .alias("stop_words"))
            .withColumns({
                "mean_word_chars": F.col("word_chars") / per_word,
                "symbols_per_word": F.col("n_symbols") / per_word,
                "stop_word_share": F.col("stop_words") / per_word,
                "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                "base_failed": (F.col("n_words") < 50)
                | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & verdict(rules)).alias("kept"), "mean_word_chars",
                    "symbols_per_word", "stop_word_share", "duplicate_line_share",
                    "upper_case_share"))
