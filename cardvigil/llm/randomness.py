"""Statistical randomness tests for tokens, implemented as column expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardvigil.llm.columns import let, total


class Encoding(NamedTuple):
    """An alphabet used to encode keys, and the minimum length needed to distinguish a key from ordinary text."""

    name: str
    alphabet: str
    min_length: int


# Ordered by ascending alphabet size. Plain numbers and plain words need the highest minimum lengths.
ENCODINGS = (
    Encoding("decimal", digits, 40),
    Encoding("hex", digits + "abcdef", 20),
    Encoding("upper_hex", digits + "ABCDEF", 20),
    Encoding("lower_letters", ascii_lowercase, 48),
    Encoding("upper_letters", ascii_uppercase, 48),
    Encoding("base32", ascii_uppercase + "234567", 20),
    Encoding("lower_base32", ascii_lowercase + "234567", 24),
    Encoding("base36", digits + ascii_lowercase, 24),
    Encoding("upper_base36", digits + ascii_uppercase, 20),
    Encoding("letters", ascii_letters, 20),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase, 20),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/", 20),
    Encoding("base64url", ascii_uppercase + ascii_lowercase + digits + "-_", 20),
)

# Character classes whose frequencies distinguish words and identifiers from keys, even in short tokens.
_CHARACTER_CLASSES = (
    "[0-9]",
    "[AEIOU]",
    "[A-Z&&[^AEIOU]]",
    "[aeiou]",
    "[a-z&&[^aeiou]]",
    "[^0-9A-Za-z]",
)


def infer_encoding(token: Column) -> Column:
    """Return the `Encoding` with the smallest alphabet that covers the token, as a struct, or null if none does."""

    def struct_if_matches(encoding: Encoding) -> Column:
        fields = (
            F.lit(value).alias(name) for name, value in encoding._asdict().items()
        )
        return F.when(
            token.rlike(rf"\A[{re.escape(encoding.alphabet)}]*+\z"), F.struct(*fields)
        )

    return F.coalesce(*map(struct_if_matches, ENCODINGS))


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return four p-values for the null hypothesis that the token's characters are uniform and independent.

    The tests are, in order: chi-squared on characters, chi-squared on character classes, a runs test around
    the alphabet's midpoint, and lag-1 serial correlation. The token must have at least two characters.
    """
    length = F.length(token).cast("double")
    radix = F.length(alphabet).cast("double")

    def chi2_term(observed: Column, probability: Column) -> Column:
        return F.pow(observed - length * probability, 2) / (length * probability)

    def class_p_value(classes: Column) -> Column:
        probabilities = F.transform(
            classes, lambda regex: F.regexp_count(alphabet, regex) / radix
        )
        terms = F.zip_with(
            F.transform(classes, lambda regex: F.regexp_count(token, regex)),
            probabilities,
            chi2_term,
        )
        return _chi_squared_tail(
            total(terms), F.greatest(F.size(classes) - 1, F.lit(1))
        )

    def serial_p_value(values: Column, score: Callable[[Column], Column]) -> Column:
        """Test lag-1 correlation. Scores have mean 0 and variance 1, so the sum of products is approximately normal."""
        products = F.transform(
            values,
            lambda value, i: score(value)
            * F.nvl(score(F.get(values, i + 1)), F.lit(0)),
        )
        return 2 * _normal_tail(F.abs(total(products)) / F.sqrt(length - 1))

    char_terms = F.transform(
        F.split(alphabet, ""),
        lambda c: chi2_term(length - F.length(F.replace(token, c)), 1 / radix),
    )
    classes = F.filter(
        F.array(*map(F.lit, _CHARACTER_CLASSES)), lambda regex: F.rlike(alphabet, regex)
    )
    uniformity = F.array(
        _chi_squared_tail(total(char_terms), radix - 1), let(classes, class_p_value)
    )

    stddev = F.sqrt((radix * radix - 1) / 12)
    z_scores = F.transform(
        F.split(token, ""),
        lambda c: (F.position(c, alphabet) - (radix + 1) / 2) / stddev,
    )
    independence = let(
        z_scores,
        lambda z: F.array(
            serial_p_value(z, F.signum), serial_p_value(z, lambda value: value)
        ),
    )
    return F.concat(uniformity, independence)


def combine_p_values(p_values: Column) -> Column:
    """Combine the p-values from `run_randomness_tests` using Fisher's method.

    Brown's correction treats the four correlated tests as three independent ones.
    """
    statistic = -0.75 * total(
        F.transform(p_values, lambda p: F.ln(F.greatest(p, F.lit(1e-60))))
    )
    return let(
        statistic, lambda x: F.least(F.exp(-x) * (1 + x + x * x / 2), F.lit(1.0))
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail by treating the statistic's cube root as normal (Wilson-Hilferty)."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail to within 0.3% for any z-score (Börjesson-Sundberg)."""

    def survival_function(z: Column) -> Column:
        tail = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, tail).otherwise(1 - tail)

    return let(z_score, survival_function)
