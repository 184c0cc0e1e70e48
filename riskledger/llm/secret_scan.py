"""Detect and redact credentials using known patterns and Shannon entropy.

Scanning uses only row-level built-in functions, so it needs no shuffle. A span has a ``kind``, a
``start`` and an exclusive ``end``. Offsets are zero-based and counted in code points.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from riskledger.llm.corpus import read_corpus_table

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


@dataclass(frozen=True)
class SecretPattern:
    """Flags each leftmost Java regex match whose ``group`` is at least ``min_length`` long."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` where a ``window`` reaches ``min_bits`` entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidate_regex(self) -> str:
        charset = "".join(
            char if char.isalnum() else f"\\{char}" for char in self.alphabet
        )
        return f"(?<![{charset}])[{charset}]{{{self.window},}}"


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", min_length=16),
)

# Over 99% of random 32-character keys reach these thresholds in at least one window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", digits + "abcdefABCDEF", window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=20, min_bits=3.8
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^[A-Z/_-]+$",  # constants
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-][0-9]*+)++$",  # words, identifiers, paths and slugs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|abcdefgh|0123456789",  # placeholder keys and alphabets
)


@dataclass(frozen=True)
class SecretRules:
    """Detection rules. The allow-list suppresses entropy candidates, never pattern matches."""

    patterns: tuple[SecretPattern, ...] = KNOWN_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(F.array(value), body)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by stride doubling; appending would be quadratic."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return _let(
        values,
        lambda array: aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, add_stride
        ),
    )


def _span(kind: Column | str, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def _match_spans(
    text: Column,
    regex: str,
    predicate: Callable[[Column], Column],
    build_spans: Callable[[Column, Column], Column],
) -> Column:
    """Concatenate ``build_spans(match, start)`` over leftmost matches satisfying ``predicate``."""
    empty_spans = F.array().cast(_SPANS_TYPE)

    def locate_matches(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, regex), matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            _prefix_sums(segment_lengths),
            lambda match, end: when(
                match.isNotNull() & predicate(match),
                build_spans(match, end - length(match)),
            ).otherwise(empty_spans),
        )
        return when(exists(matches, predicate), flatten(spans)).otherwise(empty_spans)

    return _let(regexp_extract_all(text, lit(regex), 0), locate_matches)


def _pattern_spans(text: Column, pattern: SecretPattern) -> Column:
    return _match_spans(
        text,
        pattern.regex,
        lambda match: (
            length(regexp_extract(match, pattern.regex, pattern.group))
            >= pattern.min_length
        ),
        lambda match, start: F.array(_span(pattern.kind, start, start + length(match))),
    )


def _merge_span(spans: Column, span: Column) -> Column:
    """Merge ``span`` into the last span if they overlap or are adjacent; otherwise append it.

    Spans must be added in order of start offset.
    """
    last = try_element_at(spans, lit(-1))
    merged = _span(last["kind"], last["start"], greatest(last["end"], span["end"]))
    return when(
        span["start"] <= last["end"],
        array_append(F.slice(spans, 1, size(spans) - 1), merged),
    ).otherwise(array_append(spans, span))


def _high_entropy_ranges(
    candidate: Column, start: Column, char_class: CharacterClass
) -> Column:
    """Return the spans of a candidate that are covered by high-entropy sliding windows.

    For character counts c in a window of size w, the entropy is log2(w) - sum(c log2 c) / w.
    Each slide changes two counts, so the sum (``mass``) is updated with two table lookups.
    """
    masses = [
        count * math.log2(max(count, 1)) for count in range(char_class.window + 2)
    ]
    mass_deltas = lit([curr - prev for prev, curr in zip(masses, masses[1:])])
    max_mass = (
        char_class.window * (math.log2(char_class.window) - char_class.min_bits) + 1e-6
    )

    def build_state(end: Column, counts: Column, mass: Column, spans: Column) -> Column:
        fields = {"end": end, "counts": counts, "mass": mass, "spans": spans}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def scan_windows(codes: Column) -> Column:
        def slide_window(state: Column, incoming: Column) -> Column:
            counts, end = state["counts"], state["end"] + 1
            outgoing = coalesce(get(codes, state["end"] - char_class.window), lit(-1))
            remaining_count = get(counts, outgoing) - (outgoing != incoming).cast("int")
            removed_mass = coalesce(get(mass_deltas, remaining_count), lit(0.0))
            mass = (
                state["mass"] + get(mass_deltas, get(counts, incoming)) - removed_mass
            )
            updated_counts = transform(
                counts,
                lambda count, code: (
                    count
                    + (code == incoming).cast("int")
                    - (code == outgoing).cast("int")
                ),
            )
            spans = when(
                (end >= char_class.window) & (mass <= max_mass),
                _merge_span(
                    state["spans"], _span(char_class.kind, end - char_class.window, end)
                ),
            ).otherwise(state["spans"])
            return build_state(end, updated_counts, mass, spans)

        zeros = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = build_state(
            lit(0), zeros, lit(0.0), F.array().cast(_SPANS_TYPE)
        )
        return aggregate(codes, initial_state, slide_window)["spans"]

    alphabet = lit(char_class.alphabet)
    codes = transform(split(candidate, ""), lambda char: position(char, alphabet) - 1)
    return transform(
        _let(codes, scan_windows),
        lambda span: _span(char_class.kind, start + span["start"], start + span["end"]),
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: tuple[str, ...]
) -> Column:
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"
    return _match_spans(
        text,
        char_class.candidate_regex,
        lambda candidate: ~candidate.rlike(allow_regex),
        lambda candidate, start: _high_entropy_ranges(candidate, start, char_class),
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return all secret spans in ``text``, sorted by start offset and then by rule order.

    Spans of different kinds may overlap. Null or empty text produces no spans.
    """
    spans = concat(
        F.array().cast(_SPANS_TYPE),
        *(_pattern_spans(text, pattern) for pattern in rules.patterns),
        *(
            _entropy_spans(text, char_class, rules.allow_list)
            for char_class in rules.classes
        ),
    )
    keyed_spans = transform(
        spans,
        lambda span, i: struct(
            span["start"].alias("start"), i.alias("at"), span.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a ``secrets`` column containing the ``secret_spans`` of each row's ``text``.

    Rows are scanned independently and in full, so null ids and duplicates do not affect detection.
    Empty input gives an empty result. An existing ``secrets`` column is overwritten; all other
    columns are preserved.
    """
    return docs.withColumn("secrets", secret_spans(col("text"), rules))


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single ``marker``.

    Runs in time linear in the text length. With starts and ends sorted separately, text is kept
    exactly where the n-th end precedes the next start.
    """
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), 0).alias("start"),
        array_append(spans["start"], length(text)).alias("end"),
    )
    unredacted_gaps = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )

    def extract_gaps(chars: Column) -> Column:
        return transform(
            unredacted_gaps,
            lambda gap: array_join(
                F.slice(chars, gap["start"] + 1, gap["end"] - gap["start"]), ""
            ),
        )

    return array_join(_let(split(text, ""), extract_gaps), marker)


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``. Nulls and text without secrets are unchanged."""
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text, spans, marker)).otherwise(text)

    return docs.withColumn("text", _let(secret_spans(text, rules), redact))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-pattern match counts, a digest of those matches, and all spans."""
    kinds = [pattern.kind for pattern in KNOWN_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
