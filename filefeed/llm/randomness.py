"""Statistical randomness tests for encoded strings, implemented with Spark SQL functions.

Each test's null hypothesis is that the symbols are drawn uniformly and independently from the
encoding's alphabet. Words, paths and identifiers fail the tests; generated keys pass.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    cbrt,
    coalesce,
    col,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log2,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from filefeed.scratch import materialize

# Each encoding's alphabet, split into character classes for the runs test. Smallest alphabet first.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}
# Ordinary words match these encodings, so they are inferred only for strings containing a digit.
_ENCODINGS_REQUIRING_DIGIT = {"base32", "base36", "base36_upper"}

# P-values are rounded up to 2 ** (-bin / 4) to keep their histogram small. `_grade` holds the bin.
_P_VALUE_BINS_PER_HALVING = 4
_MAX_P_VALUE_BIN = 200


def with_p_values(strings: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``value``, per-test p-values, and the combined ``p_random``.

    The per-test columns are ``p_uniform`` (chi-squared), ``p_runs`` and ``p_serial``. Values must
    have at least three symbols. The added columns are null if a value matches no encoding.
    """
    length = F.length("value").cast("double")
    p_values = {
        "p_uniform": _uniformity_p_value(length),
        "p_runs": _runs_p_value(length),
        "p_serial": _serial_correlation_p_value(length),
    }
    sorted_p = array_sort(array(*p_values))
    # Combine with Simes' method, which remains valid for these positively dependent tests.
    combined_p = least(
        *(sorted_p[rank] * len(p_values) / (rank + 1) for rank in range(len(p_values)))
    )
    return (
        strings.withColumn("_code", _infer_encoding(col("value")))
        .withColumns(
            {"_symbols": F.length("_code.alphabet"), "_ranks": _centred_ranks()}
        )
        .withColumns(p_values)
        .select(
            *strings.columns, "_code.encoding", *p_values, combined_p.alias("p_random")
        )
    )


def filter_random_strings(strings: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep rows whose ``value`` matches an encoding and is not rejected as non-random.

    Uses the Benjamini-Hochberg procedure (1995): the expected fraction of rejected strings that
    are truly random is at most ``false_discovery_rate``. The procedure runs over all rows,
    stratified by encoding and log2 length bucket, because both affect the tests' power and the
    proportion of ordinary words.
    """
    stratum_keys = ["encoding", "_length_class"]
    neg_log2_p = -log2(
        greatest(
            "p_random", lit(2.0 ** (-_MAX_P_VALUE_BIN / _P_VALUE_BINS_PER_HALVING))
        )
    )
    binned = materialize(
        with_p_values(strings)
        .withColumn("_length_class", floor(log2(F.length("value"))))
        .withColumn("_grade", floor(neg_log2_p * _P_VALUE_BINS_PER_HALVING))
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("_grade")))
    threshold = (
        false_discovery_rate * cumulative_count / F.sum("count").over(stratum_window)
    )
    is_significant = (
        F.pow(lit(2.0), -col("_grade") / _P_VALUE_BINS_PER_HALVING) <= threshold
    )
    cutoffs = (
        binned.groupBy(*stratum_keys, "_grade")
        .count()
        .withColumn(
            "_cutoff",
            when(is_significant, col("_grade")).otherwise(_MAX_P_VALUE_BIN + 1),
        )
        .groupBy(*stratum_keys)
        .agg(F.min("_cutoff").alias("_cutoff"))
    )
    # Safe to broadcast: at most one cutoff per encoding for each of 31 length buckets.
    with_cutoffs = binned.join(cutoffs.hint("broadcast"), stratum_keys)
    return with_cutoffs.filter("_grade < _cutoff").select(
        *strings.columns, "encoding", "p_random"
    )


def _infer_encoding(value: Column) -> Column:
    candidates = []
    for name, char_classes in ENCODINGS.items():
        alphabet = "".join(char_classes)
        in_alphabet = ~value.rlike(f"[^{re.escape(alphabet)}]")
        class_probabilities = [len(symbols) / len(alphabet) for symbols in char_classes]
        metadata = {
            "encoding": name,
            "alphabet": alphabet,
            "run": "|".join(f"[{re.escape(symbols)}]+" for symbols in char_classes),
            "two_alike": sum(p**2 for p in class_probabilities),
            "three_alike": sum(p**3 for p in class_probabilities),
        }
        metadata_struct = struct(
            *(lit(item).alias(field) for field, item in metadata.items())
        )
        is_match = (
            in_alphabet & value.rlike("[0-9]")
            if name in _ENCODINGS_REQUIRING_DIGIT
            else in_alphabet
        )
        candidates.append(when(is_match, metadata_struct))
    return coalesce(*candidates)


def _centred_ranks() -> Column:
    alphabet = col("_code.alphabet")
    mean_rank = (F.length(alphabet) + 1) / 2
    return transform(
        split("value", ""), lambda symbol: position(symbol, alphabet) - mean_rank
    )


def _uniformity_p_value(length: Column) -> Column:
    """Run Pearson's chi-squared test, using its exact first three moments, not asymptotic ones."""
    alphabet_size = col("_symbols")
    sum_squared_counts = aggregate(
        split("_code.alphabet", ""),
        lit(0.0),
        lambda acc, symbol: acc
        + (length - F.length(replace(col("value"), symbol))) ** 2,
    )
    deviation = (
        alphabet_size * sum_squared_counts / length - length - (alphabet_size - 1)
    )
    variance = 2 * (alphabet_size - 1) * (length - 1) / length
    scale = (alphabet_size + 2 * length - 6) / (2 * length)
    dof = variance / (2 * scale**2)
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    cbrt_var = 2 / (9 * dof)
    return _upper_tail_p_value(
        (cbrt(1 + deviation / (scale * dof)) - 1 + cbrt_var) / sqrt(cbrt_var)
    )


def _runs_p_value(length: Column) -> Column:
    """Test for too few character-class runs, as in concatenated words and numbers."""
    p_pair = col("_code.two_alike")
    p_triple = col("_code.three_alike")
    transitions = regexp_count("value", col("_code.run")) - 1
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair**2
    )
    return _upper_tail_p_value(
        ((length - 1) * (1 - p_pair) - transitions) / sqrt(variance)
    )


def _serial_correlation_p_value(length: Column) -> Column:
    """Test for lag-1 autocorrelation of the symbols' ranks in the alphabet."""
    next_ranks = F.slice("_ranks", 2, size("_ranks"))
    products = zip_with(
        "_ranks", next_ranks, lambda rank, next_rank: rank * zeroifnull(next_rank)
    )
    total = aggregate(products, lit(0.0), lambda acc, product: acc + product)
    return _two_tailed_p_value(
        total / ((col("_symbols") ** 2 - 1) / 12 * sqrt(length - 1))
    )


def _two_tailed_p_value(z_score: Column) -> Column:
    """Return P(|Z| > |z_score|) for a standard normal Z, using Lin's approximation (1989)."""
    return transform(array(F.abs(z_score)), lambda z: exp(-0.717 * z - 0.416 * z * z))[
        0
    ]


def _upper_tail_p_value(z_score: Column) -> Column:
    def tail_probability(z: Column) -> Column:
        return when(z >= 0, _two_tailed_p_value(z) / 2).otherwise(
            1 - _two_tailed_p_value(z) / 2
        )

    return transform(array(z_score), tail_probability)[0]
