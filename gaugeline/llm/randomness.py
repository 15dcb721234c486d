"""Statistical randomness tests for tokens, implemented as column expressions.

Each test returns a p-value under the null hypothesis that the token's symbols are independent and uniform over the
alphabet of its encoding. Words, identifiers, paths and counters score near zero; generated keys do not.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.arrays import array_sum, let


@dataclass(frozen=True)
class TokenEncoding:
    name: str
    alphabet: str

    @property
    def pattern(self) -> str:
        return f"^[{re.escape(self.alphabet)}]+$"


# Common text encodings for random bytes, smallest alphabet first.
ENCODINGS = (
    TokenEncoding("decimal", digits),
    TokenEncoding("hex", digits + "abcdef"),
    TokenEncoding("hex", digits + "ABCDEF"),
    TokenEncoding("base32", ascii_uppercase + "234567"),
    TokenEncoding("base36", digits + ascii_lowercase),
    TokenEncoding("base36", digits + ascii_uppercase),
    TokenEncoding("base62", ascii_uppercase + ascii_lowercase + digits),
    TokenEncoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    TokenEncoding("base64", ascii_uppercase + ascii_lowercase + digits + "-_"),
)

# Matches words, including delimited, camel-case and numbered ones. These are plain text rather than encoded bytes.
_WORD_LIKE_PATTERN = (
    r"^[0-9]{0,4}+(?:(?:[A-Z]?+[a-z+/_-]{2,}+)++|[A-Z+/_-]++)[0-9]{0,4}+$"
)

# Alphabets are grouped into this many bins, so each bin's expected count is several symbols even for short tokens.
_CHI_SQUARED_BINS = 5


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest encoding that matches ``token``, or null if none does."""
    result = F.when(token.rlike(_WORD_LIKE_PATTERN), None)
    for encoding in ENCODINGS:
        encoding_struct = F.struct(
            F.lit(encoding.name).alias("name"),
            F.lit(encoding.alphabet).alias("alphabet"),
        )
        result = result.when(token.rlike(encoding.pattern), encoding_struct)
    return result


def symbol_values(token: Column, alphabet: Column) -> Column:
    """Return each character's 0-based index in ``alphabet``."""
    return F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
    )


def chi_squared_tail(statistic: Column, dof: int) -> Column:
    """Return the exact chi-squared upper-tail probability. The degrees of freedom, ``dof``, must be even."""

    def tail_probability(half_stat: Column) -> Column:
        return F.exp(-half_stat) * sum(
            F.pow(half_stat, power) / math.factorial(power) for power in range(dof // 2)
        )

    return let(statistic / 2, tail_probability)


def normal_tails(z: Column) -> Column:
    """Return the two-tailed standard normal p-value for ``z``, accurate to within 0.3 percent.

    Uses the approximation of Börjesson and Sundberg (1979), which stays accurate far out in the tail.
    """

    def tail_probability(x: Column) -> Column:
        density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        return F.least(
            2 * density / (0.661 * x + 0.339 * F.sqrt(x * x + 5.51)), F.lit(1.0)
        )

    return let(F.abs(z), lambda x: F.when(x.isNotNull(), tail_probability(x)))


def uniformity_test(values: Column, radix: Column) -> Column:
    """Apply Pearson's chi-squared test for uniformity over an alphabet of ``radix`` symbols."""

    def chi_squared_term(bin_id: Column) -> Column:
        low = F.floor(bin_id * radix / _CHI_SQUARED_BINS)
        high = F.floor((bin_id + 1) * radix / _CHI_SQUARED_BINS)
        observed = F.size(
            F.filter(values, lambda value: (value >= low) & (value < high))
        )
        expected = F.size(values) * (high - low) / radix
        return F.pow(observed - expected, 2) / expected

    bin_ids = F.sequence(F.lit(0), F.lit(_CHI_SQUARED_BINS - 1))
    return chi_squared_tail(
        array_sum(F.transform(bin_ids, chi_squared_term), "double"),
        _CHI_SQUARED_BINS - 1,
    )


def runs_test(values: Column, radix: Column) -> Column:
    """Apply the Wald-Wolfowitz test to runs of symbols from the lower and upper halves of the alphabet.

    A token that uses only one half scores zero.
    """

    def is_upper(value: Column) -> Column:
        return 2 * value >= radix

    n = F.size(values).cast("double")
    n_runs = 1 + F.size(
        F.filter(
            values,
            lambda value, index: is_upper(value) != is_upper(F.get(values, index - 1)),
        )
    )

    def z_score(n_upper: Column) -> Column:
        expected_changes = 2 * n_upper * (n - n_upper) / n
        return F.try_divide(
            n_runs - 1 - expected_changes,
            F.sqrt(expected_changes * (expected_changes - 1) / (n - 1)),
        )

    return F.coalesce(
        normal_tails(let(F.size(F.filter(values, is_upper)), z_score)), F.lit(0.0)
    )


def serial_correlation_test(values: Column) -> Column:
    """Test the symbols for lag-1 autocorrelation. A token of one repeated symbol scores zero."""
    n = F.size(values).cast("double")

    def z_score(centred: Column) -> Column:
        products = F.transform(
            centred,
            lambda value, index: value
            * F.coalesce(F.get(centred, index + 1), F.lit(0.0)),
        )
        squares = F.transform(centred, lambda value: value * value)
        return (
            F.try_divide(array_sum(products, "double"), array_sum(squares, "double"))
            + 1 / n
        ) * F.sqrt(n)

    centred = let(
        array_sum(values) / n,
        lambda mean: F.transform(values, lambda value: value - mean),
    )
    return F.coalesce(normal_tails(let(centred, z_score)), F.lit(0.0))


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Combine the three tests' p-values using Fisher's method. ``token`` must have at least two symbols."""

    def combine_p_values(values: Column) -> Column:
        radix = F.length(alphabet)
        p_values = (
            uniformity_test(values, radix),
            runs_test(values, radix),
            serial_correlation_test(values),
        )
        return chi_squared_tail(
            -2 * sum(F.log(F.greatest(p, F.lit(1e-300))) for p in p_values),
            2 * len(p_values),
        )

    return let(symbol_values(token, alphabet), combine_p_values)


def fdr_threshold(p_values: Column, alpha: float) -> Column:
    """Return the inclusive Benjamini-Hochberg p-value threshold that controls the false discovery rate at ``alpha``.

    The threshold is -1 if no hypothesis can be rejected.
    """

    def find_threshold(sorted_p: Column) -> Column:
        return F.array_max(
            F.filter(
                sorted_p, lambda p, index: p * F.size(sorted_p) <= (index + 1) * alpha
            )
        )

    return F.coalesce(let(F.sort_array(p_values), find_threshold), F.lit(-1.0))
