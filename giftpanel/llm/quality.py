"""Quality rules for documents, and for the hosts that they come from. Built-in expressions only.

A host on which most texts break a rule is not trusted with its other texts either. Since a few failures say little
about a small host, each host's failure rate is shrunk towards that of all hosts by an empirical beta prior.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftpanel.llm.frames import bind, select_with_document_key, row_struct
from giftpanel.operators.joins import null_safe_join
from giftpanel.runtime.workspace import materialise, materialise_with_metrics

REPEAT_WINDOW = 8

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityRules:
    """The limits for a document, and the shrunk failure rate that its host must clearly exceed to be rejected."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    max_echo_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5
    deviations_above: float = 2.0


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row: ``doc_id``, the :func:`text_measures`, ``host`` and the verdicts.

    ``base_failed`` marks a text that is too short or too repetitive, and ``failed`` one that breaks any rule. A
    document is ``kept`` unless it failed or its ``host_failure_rate`` is too high (``host_rejected``).

    A null or empty text has no words and fails. A document without a host is judged by its text alone. Ids play
    no part, and copies of a text count once towards their host's rate. An empty table gives an empty result.
    """
    ruled = materialise(_apply_document_rules(docs, host, rules))
    judged = null_safe_join(
        ruled.drop("text_hash"), _flag_rejected_hosts(ruled, rules), ["host"], "left"
    )
    return judged.fillna({"host_rejected": False}).withColumn(
        "kept", ~F.col("failed") & ~F.col("host_rejected")
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, repeated ones as often as they came.

    Rows that pass the rules are stored as they are measured, so only the rejected hosts need to be joined to them.
    """
    passing = F.when(~F.col("failed"), F.col("row")).alias("row")
    outcomes = _apply_document_rules(docs, host, rules, row_struct()).select(
        "host", "text_hash", "failed", passing
    )
    ruled = materialise(outcomes, compression="zstd")
    rejected = materialise(
        _flag_rejected_hosts(ruled, rules).filter("host_rejected").select("host")
    )
    return null_safe_join(
        ruled.filter(~F.col("failed")), rejected, ["host"], "left_anti"
    ).select("row.*")


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts over the words (between ASCII white space) and the lines with a word.

    ``n_dup_lines`` are equal to an earlier line, and ``n_repeat_words`` lie in a window that the text has twice.
    ``n_echo_words`` are equal to the word before them, which also tells of runs too short to hold a window twice.
    """
    text = F.coalesce(text, F.lit(""))
    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")
    all_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": F.size(
                F.filter(words, lambda word, at: word == F.get(words, at - 1))
            ),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(
        all_words, lambda words: bind(all_lines, lambda lines: measure(words, lines))
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """From rows of ``host`` and ``failed``, each host's beta posterior: ``host_failure_rate`` and its deviation."""
    n = F.col("n").cast("double")
    n_failed = F.col("n_failed").cast("double")
    hosts, sums = materialise_with_metrics(
        outcomes.groupBy("host").agg(
            F.count("*").alias("n"), F.count_if("failed").alias("n_failed")
        ),
        n_hosts=F.count("*"),
        rates=F.sum(n_failed / n),
        squares=F.sum((n_failed / n) ** 2),
        noise=F.sum(1 / n),
    )
    mean, weight = _fit_beta_prior(**sums) if sums["n_hosts"] else (0.0, 1.0)
    rate = (n_failed + mean * weight) / (n + weight)
    posterior = {
        "host_failure_rate": rate,
        "host_rate_deviation": F.sqrt(rate * (1 - rate) / (n + weight + 1)),
    }
    return hosts.select(
        "host", *(F.round(value, 9).alias(name) for name, value in posterior.items())
    )


def _fit_beta_prior(
    n_hosts: int, rates: float, squares: float, noise: float
) -> tuple[float, float]:
    """The prior's mean and its weight in texts, by the beta-binomial moments (Kleinman, JASA 1973).

    Every host counts alike, so that a giant does not set the prior. The weight stays between 2 and 1,000
    texts: one text never condemns a host, and a large host always speaks for itself.
    """
    mean = rates / n_hosts
    variance = (squares - n_hosts * mean**2) / max(n_hosts - 1, 1)
    by_chance = mean * (1 - mean) * noise / n_hosts
    at_most = mean * (1 - mean) - by_chance
    correlation = (variance - by_chance) / at_most if at_most > 0 else 0.0
    return mean, 1 / min(max(correlation, 1 / 1001), 1 / 3) - 1


def _apply_document_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules, *carried: Column
) -> DataFrame:
    host = F.col(host) if isinstance(host, str) else host
    measured = select_with_document_key(
        docs,
        F.inline(F.array(compute_text_metrics(F.col("text")))),
        host.alias("host"),
        *carried,
    )
    n_words = F.col("n_words")
    shortest, longest = rules.mean_word_length
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
        | (F.col("n_echo_words") > rules.max_echo_share * n_words)
        | ~F.col("word_chars").between(shortest * n_words, longest * n_words)
    )
    return measured.withColumns({"base_failed": base_failed, "failed": failed})


def _flag_rejected_hosts(ruled: DataFrame, rules: QualityRules) -> DataFrame:
    rates = estimate_host_failure_rates(
        ruled.filter(F.col("host").isNotNull())
        .select("host", "text_hash", "failed")
        .distinct()
    )
    least_rate = F.col("host_failure_rate") - rules.deviations_above * F.col(
        "host_rate_deviation"
    )
    return rates.withColumn("host_rejected", least_rate > rules.max_host_failure_rate)


def _count_repeated_words(words: Column) -> Column:
    """Windows are compared as text only in the few documents where two of them have the same hash."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    all_differ = F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1)

    def window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    repeated = bind(
        F.sort_array(F.transform(starts, window)), _find_duplicate_window_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(all_differ, 0)
        .otherwise(bind(repeated, _count_covered_words))
    )


def _find_duplicate_window_starts(windows: Column) -> Column:
    def repeats(window: Column, at: Column) -> Column:
        return (window["text"] == F.get(windows, at - 1)["text"]) | (
            window["text"] == F.get(windows, at + 1)["text"]
        )

    return F.sort_array(F.filter(windows, repeats)["start"])


def _count_covered_words(starts: Column) -> Column:
    gained = F.transform(
        starts,
        lambda start, at: F.least(start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(gained, F.lit(0), lambda total, n: total + n)
