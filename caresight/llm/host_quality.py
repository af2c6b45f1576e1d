"""Quality rules judged by document and by host.

A document is measured on its own row. Rule failures are then counted by host and turned
into failure rates, shrunk towards the rate of all hosts by a beta prior that the hosts'
own rates give, so that a host with few documents isn't judged by them alone. The verdict
on a host goes back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.llm.common import settled

BLANKS = " \t\n\x0b\x0c\r"
SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Rules by name; a document fails a rule if its condition holds.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("too_short", "repetitive")


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, though ``use`` names it several times."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs twice or more.

    Runs are compared by hash. Where some are equal, sorting brings them together, and the
    places of the equal ones are added up without counting a word twice.
    """

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def places(s: Column) -> Column:
            def same(k: Column) -> Column:
                return F.get(s, k)["run"]

            equal = F.filter(s, lambda x, k: x["run"].eqNullSafe(same(k - 1)) | x["run"].eqNullSafe(same(k + 1)))
            return F.array_sort(F.transform(equal, lambda x: x["at"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            _bound(ordered, places),
            start,
            lambda sofar, at: F.struct((sofar["n"] + F.least(at - sofar["last"], F.lit(3))).alias("n"), at.alias("last")),
            lambda sofar: sofar["n"],
        )

    def hashed(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(places, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    found = _bound(hashed(words), lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0))
    return F.when(F.size(words) > 3, found).otherwise(0)


def measured(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    """The columns ``keep`` and the measures of each whole text; all 0 for NULL.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one) and n_repeat_words.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        *keep,
        F.array_remove(F.split(value, SEPARATORS), "").alias("words"),
        F.length(F.translate(value, BLANKS, "")).alias("word_chars"),
        (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).alias("n_symbols"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
    }
    return rows.select(*keep, *(c.cast("bigint").alias(name) for name, c in counts.items()))


def host_verdicts(failures: DataFrame, worst: float) -> DataFrame:
    """``failures`` (host, n, and failed documents by rule) with ``host_kept``.

    The prior of a rule has the mean and, by moments, the spread of the hosts' rates. A
    host is dropped if its shrunk rate of any rule reaches ``worst``.
    """
    moments = []
    for rule in RULES:
        rate = F.col(rule) / F.col("n")
        moments += [
            (F.sum(rule) / F.sum("n")).alias(f"{rule}_mean"),
            F.var_pop(rate).alias(f"{rule}_spread"),
        ]
    prior = failures.agg(*moments, F.avg(1 / F.col("n")).alias("thinness"))
    rejected = F.lit(False)
    for rule in RULES:
        mean = F.col(f"{rule}_mean")
        noise = mean * (1 - mean)
        # Spread beyond what hosts of these sizes would show with one common rate.
        real = F.greatest(F.col(f"{rule}_spread") - noise * F.col("thinness"), noise / 1000, F.lit(1e-9))
        strength = F.greatest(noise / real - 1, F.lit(1.0))
        rejected = rejected | ((F.col(rule) + strength * mean) / (F.col("n") + strength) >= worst)
    # The prior is one row.
    return failures.join(F.broadcast(prior)).select("host", (~rejected).alias("host_kept"))


def judged(docs: DataFrame, host: str = "source", text: str = "text", key: str = "doc_id", worst: float = 0.5) -> DataFrame:
    """One row per document: key, measures, ``base_failed`` and ``kept``.

    ``base_failed``: too short or repetitive. ``kept``: neither that nor on a dropped
    host. Documents with a NULL host share one host of their own; NULL texts count as
    empty and fail. Repeated rows are judged each.
    """
    named = docs.select(F.col(key), F.col(host).alias("host"), F.col(text).alias("text"))
    rows = settled(measured(named, "text", key, "host"))
    failures = rows.groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items())
    )
    verdicts = host_verdicts(failures, worst).withColumnRenamed("host", "judged_host")
    failed = F.expr(" or ".join(f"({RULES[name]})" for name in BASE_RULES))
    return (
        rows.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
        .drop("host", "judged_host", "host_kept")
    )
