"""Statistical tests for whether a token was drawn at random from its encoding's alphabet.

Words, identifiers, paths and counters tend to fail at least one of them:

* chi-squared tests of uniformity over individual symbols and, because short tokens have too few
  observations per symbol, over character classes (upper case, lower case and other);
* a runs test on how often the character class changes;
* a serial correlation test on adjacent symbols.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from daybook.llm.expressions import let, array_sum

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
TESTS = ("symbols", "classes", "runs", "serial")

_CLASSES = {"U": ascii_uppercase, "l": ascii_lowercase, "0": digits + "+/-_"}
_MAX_Z_SCORE = 30.0


def infer_encoding(token: Column) -> Column:
    """Return the narrowest matching encoding, or null for a plain word, a number or no match."""
    is_word_or_number = token.rlike("^(?:[A-Z]++|[A-Z]?[a-z]++|[^A-Za-z]++)$")
    matching_encodings = (
        when(token.rlike(rf"^[\Q{alphabet}\E]++$"), name)
        for name, alphabet in ENCODINGS.items()
    )
    return when(~is_word_or_number, coalesce(*matching_encodings))


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values for the ``TESTS``. The token must have at least three symbols."""
    alphabets = map_from_arrays(lit(list(ENCODINGS)), lit(list(ENCODINGS.values())))

    def compute_p_values(alphabet: Column) -> Column:
        return let(
            array(_char_classes(token), _char_classes(alphabet)),
            lambda classes: struct(
                _chi_squared_test(token, alphabet).alias("symbols"),
                _chi_squared_test(classes[0], classes[1]).alias("classes"),
                _runs_test(classes[0], classes[1]).alias("runs"),
                _serial_correlation_test(token, alphabet).alias("serial"),
            ),
        )

    return let(alphabets[encoding], compute_p_values)


def combined_p_value(p_values: Column) -> Column:
    """Combine the p-values by Fisher's method (chi-squared tail with eight degrees of freedom)."""
    neg_log_sum = let(p_values, lambda p: -sum(log(p[name]) for name in TESTS))
    return let(neg_log_sum, lambda x: exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))


def _char_classes(symbols: Column) -> Column:
    class_codes = "".join(code * len(chars) for code, chars in _CLASSES.items())
    return translate(symbols, "".join(_CLASSES.values()), class_codes)


def _symbol_frequency(symbol: Column, symbols: Column) -> Column:
    return 1 - octet_length(replace(symbols, symbol)) / octet_length(symbols)


def _distinct_symbols(population: Column) -> Column:
    return array_distinct(split(population, ""))


def _chi_squared_test(observed: Column, population: Column) -> Column:
    """Return Pearson's p-value for ``observed`` vs. ``population`` (Wilson-Hilferty approximation)."""
    ratios = transform(
        _distinct_symbols(population),
        lambda symbol: _symbol_frequency(symbol, observed) ** 2
        / _symbol_frequency(symbol, population),
    )

    def compute_p_value(terms: Column) -> Column:
        dof = F.size(terms) - 1
        chi_squared = octet_length(observed) * (array_sum(terms) - 1)
        variance = 2 / (9 * dof)
        return _normal_tail((cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance))

    return let(ratios, compute_p_value)


def _runs_test(classes: Column, population: Column) -> Column:
    """Return the two-sided p-value of a multi-class runs test, assuming independent draws."""
    num_pairs = octet_length(classes) - 1
    runs = regexp_extract_all(
        classes, lit("|".join(f"{code}++" for code in _CLASSES)), 0
    )

    def compute_p_value(class_probs: Column) -> Column:
        p_same_pair = array_sum(transform(class_probs, lambda p: p**2))
        p_same_triple = array_sum(transform(class_probs, lambda p: p**3))
        expected_changes = num_pairs * (1 - p_same_pair)
        variance = expected_changes * p_same_pair + 2 * (num_pairs - 1) * (
            p_same_triple - p_same_pair**2
        )
        return 2 * _normal_tail(
            F.abs(F.size(runs) - 1 - expected_changes) / sqrt(variance)
        )

    return let(
        transform(
            _distinct_symbols(population),
            lambda symbol: _symbol_frequency(symbol, population),
        ),
        compute_p_value,
    )


def _serial_correlation_test(token: Column, alphabet: Column) -> Column:
    """Return the two-sided p-value for lag-1 correlation, using the moments of uniform symbols."""
    size = octet_length(alphabet)
    centred = transform(split(token, ""), lambda s: instr(alphabet, s) - (size + 1) / 2)
    products = let(
        centred,
        lambda xs: transform(F.slice(xs, 2, F.size(xs)), lambda x, i: x * xs[i]),
    )
    stddev = (size * size - 1) / 12 * sqrt(octet_length(token) - 1)
    return 2 * _normal_tail(F.abs(array_sum(products)) / stddev)


def _normal_tail(z_score: Column) -> Column:
    """Approximate P(Z > z_score) within 0.3%, even in the far tail (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        x = least(F.abs(z), lit(_MAX_Z_SCORE))
        divisor = math.sqrt(2 * math.pi) * (0.661 * x + 0.339 * sqrt(x * x + 5.51))
        return let(exp(-x * x / 2) / divisor, lambda p: when(z < 0, 1 - p).otherwise(p))

    return let(z_score, approximate_tail)
