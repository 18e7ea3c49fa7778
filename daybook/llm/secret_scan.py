"""Secret detection: regex rules for known formats, randomness tests for unknown ones.

Every long token goes through the tests in ``daybook.llm.randomness``, whose null hypothesis is that
the token is a random key. A *discovery* therefore marks a token as harmless, and a false discovery
is a missed key. The Benjamini-Hochberg procedure bounds the expected fraction of keys among the
dismissed tokens. It runs over the whole corpus, stratified by encoding and log2 of token length,
because short tokens give weaker evidence and are far more likely to be words. Tokens that are not
dismissed are reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    map_from_arrays,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from daybook.llm.expressions import let, text_or_empty
from daybook.llm.randomness import (
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)
from daybook.llm.spans import find_all, span_of
from daybook.session import materialize

BASE_KINDS = ("assign", "access", "hex")
RANDOM = "random"

# Known formats: credential assignments, cloud access key ids and long hex strings.
_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 8
_ACCESS = r"AKIA[A-Z0-9]{12,}+"
_HEX = r"[0-9a-f]{32,}+"
_TOKEN = r"[A-Za-z0-9+/_-]{20,}+={0,2}"

# P-values are bucketed into this many grades per power of ten, clamped at the minimum p-value.
_GRADES_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Return ``(doc_id, spans)`` with the secrets in each document; see ``daybook.llm.spans``.

    Spans are sorted by start offset, then in ``BASE_KINDS`` order. ``random`` spans come from the
    randomness tests and are dropped if the previous span contains them. Texts are scanned in full
    regardless of length, and null or empty texts have no spans. ``doc_id`` is passed through, even
    if null or duplicated, and every row contributes to the thresholds. Other columns are ignored.
    Empty input produces empty output.
    """
    candidates_df = materialize(
        docs.select("doc_id", _extract_candidates(text_or_empty()).alias("found"))
    )
    tokens_df = candidates_df.select(inline("found")).filter(~col("base"))
    thresholds = compute_grade_thresholds(tokens_df, false_discovery_rate)
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit(list(thresholds.values()))
    )

    def should_report(candidate: Column) -> Column:
        threshold = threshold_map.cast("map<string,int>")[candidate["stratum"]]
        return coalesce(candidate["grade"] < threshold, lit(True))

    def drop_contained_spans(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda s, i: s["base"] | (i == 0) | (get(spans, i - 1)["end"] < s["end"]),
        )

    spans = let(
        transform(F.filter("found", should_report), span_of), drop_contained_spans
    )
    return candidates_df.select("doc_id", spans.alias("spans"))


def p_value_to_grade(p_value: Column) -> Column:
    """Bucket a p-value on a log scale, rounding conservatively. Higher grades are less random."""
    neg_log_p = -log10(greatest(p_value, lit(_MIN_P_VALUE)))
    return floor(neg_log_p * _GRADES_PER_DECADE).cast("int")


def compute_grade_thresholds(
    tokens_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest ``grade`` at which tokens are dismissed, for each ``stratum`` that has one.

    The step-up procedure only needs counts per grade, so the p-values are never sorted. There are
    at most 31 strata per encoding.
    """
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("grade")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    significant_df = (
        tokens_df.groupBy("stratum", "grade")
        .count()
        .withColumn("allowed", critical_value)
        .filter(F.pow(10.0, -col("grade") / _GRADES_PER_DECADE) <= col("allowed"))
    )
    return dict(significant_df.groupBy("stratum").agg(F.min("grade")).collect())


def _extract_candidates(text: Column) -> Column:
    """Return the rule-based spans and tested tokens in a text, sorted by offset."""

    def find_matches(has_token: Column) -> Column:
        searches = [
            (_ASSIGN, text.contains("=") | text.contains(":")),
            (_ACCESS, text.contains("AKIA")),
            (_HEX, has_token),
            (_TOKEN, has_token),
        ]
        return find_all(text, searches)

    classified = transform(
        sort_array(let(text.rlike(_TOKEN), find_matches)), _classify_match
    )
    return F.filter(classified, lambda candidate: candidate.isNotNull())


def _classify_match(match: Column) -> Column:
    """Convert a match to a span, or null if invalid. Tokens also get ``stratum`` and ``grade``."""
    kind = lit([*BASE_KINDS, RANDOM])[match["rank"]]
    token = substring_index(match["text"], "=", 1)
    is_long_enough = (
        length(regexp_extract(match["text"], _ASSIGN, 2)) >= _MIN_VALUE_LENGTH
    )

    def build_candidate(encoding: Column) -> Column:
        is_tested = encoding.isNotNull()
        stratum = concat_ws(" ", encoding, floor(log2(length(token))))
        grade = p_value_to_grade(
            combined_p_value(let(token, lambda t: run_randomness_tests(t, encoding)))
        )
        span = struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            kind.alias("kind"),
            (~is_tested).alias("base"),
            when(is_tested, stratum).alias("stratum"),
            when(is_tested, grade).alias("grade"),
        )
        is_valid = when(kind == RANDOM, is_tested).otherwise(
            (kind != "assign") | is_long_enough
        )
        return when(is_valid, span)

    return let(when(kind == RANDOM, infer_encoding(token)), build_candidate)
