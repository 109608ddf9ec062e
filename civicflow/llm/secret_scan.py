"""Detect and mask credentials in text using only Spark SQL expressions, without a shuffle.

Three regex signatures detect secrets with a known format. Other keys are detected by entropy: a
window slides over each long run of a character class, and the run is flagged if any window's
Shannon entropy reaches the class threshold, unless the run matches the allowlist.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from civicflow.functions.columns import floor_div, named
from civicflow.llm.corpus import text_or_empty, select_texts

_BLOCK_LENGTH = 256


@dataclass(frozen=True)
class Signature:
    """A regex rule that flags a match if the secret, captured by ``group``, meets ``min_length``.

    The capture group must end where the match ends.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the entropy threshold, in bits per character, for flagging a window."""

    kind: str
    alphabet: str
    min_entropy: float
    window: int = 20


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    Signature("access", "AKIA[A-Z0-9]{14,}", min_length=18),
    Signature("hex", "[0-9a-f]{16,}", min_length=16),
)

# Each threshold is about 1.5 standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

# High-entropy false positives: words, names and paths with occasional digits, plain numbers,
# UUIDs, documentation placeholders, alphabet sequences and integrity hashes.
ALLOWLIST_PATTERNS = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]++(?![A-Za-z])|[/_+-])++$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|sample|placeholder|changeme|dummy)",
    r"(?i:abcdefgh|01234567)",
    r"^sha(256|384|512)-",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. ``allowed`` patterns suppress entropy findings, never signatures."""

    signatures: tuple[Signature, ...] = SIGNATURES
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Scan each row's full text with `find_secret_spans` and return ``doc_id`` and ``findings``.

    Null or empty text has no findings. Null and duplicate IDs pass through unchanged, and other
    columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id", find_secret_spans(col("text"), rules).alias("findings")
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    rules: SecretRules = SecretRules(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping or adjacent secrets share one mask. In an assignment, only the value is masked.
    Texts without secrets, including nulls, are unchanged. If ``length_column`` exists in ``docs``,
    it is updated to the new length in code points for each modified text.
    """

    def mask_findings(findings: Column) -> Column:
        secrets = transform(
            findings, lambda span: struct(span["secret_start"], span["end"])
        )
        masked_text = _let(
            array_sort(secrets), lambda spans: _replaced(col("text"), spans, mask)
        )
        return when(size(findings) > 0, masked_text)

    masked_text = _let(find_secret_spans(text_or_empty(), rules), mask_findings).alias(
        "masked"
    )
    columns = {name: col("doc")[name] for name in docs.columns}
    columns["text"] = coalesce("masked", columns["text"])
    if length_column in columns:
        columns[length_column] = coalesce(F.length("masked"), columns[length_column])
    return docs.select(struct("*").alias("doc"), masked_text).select(named(columns))


def find_secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return an array of ``(kind, start, end, secret_start)``, sorted by start, then rule order.

    Positions are zero-based code point offsets and ``end`` is exclusive. ``start`` is the start of
    the full match, and ``secret_start`` is the start of the part to mask.
    """
    rule_spans = [
        (rule.kind, _find_signature_spans(text, rule)) for rule in rules.signatures
    ]
    rule_spans += [
        (rule.kind, _find_entropy_spans(text, rule, rules.allowed))
        for rule in rules.classes
    ]
    kinds = array(*(lit(kind) for kind, _ in rule_spans))
    ranked_spans = transform(
        array(*(spans for _, spans in rule_spans)),
        lambda spans, rank: transform(
            spans,
            lambda span: struct(span["start"], rank.alias("rank"), span.alias("span")),
        ),
    )
    return transform(
        sort_array(flatten(ranked_spans)),
        lambda entry: struct(
            kinds[entry["rank"]].alias("kind"),
            *(
                entry["span"][name].alias(name)
                for name in ("start", "end", "secret_start")
            ),
        ),
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy of any full window over a string in the class's alphabet.

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of
    ``n log2 n`` over its character counts. Each step changes two counts, so only two terms of the
    sum need updating.
    """
    window = char_class.window

    def mass_delta(count: Column) -> Column:
        return (count + 1) * log2(count + 1) - count * log2(greatest(count, lit(1)))

    def find_min_mass(codes: Column) -> Column:
        def update_state(state: Column, step: Column) -> Column:
            counts = state["counts"]
            incoming = step["enters"]
            outgoing = step["leaves"]
            removed_mass = when(
                outgoing >= 0, mass_delta(counts[outgoing] - 1)
            ).otherwise(0.0)
            mass = (
                state["mass"]
                - removed_mass
                + mass_delta(counts[incoming] - (incoming == outgoing).cast("int"))
            )
            new_counts = transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            min_mass = least(state["least"], when(step["full"], mass))
            return struct(
                new_counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
            )

        steps = transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )
        initial_state = struct(
            array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
            lit(0.0).alias("mass"),
            lit(None).cast("double").alias("least"),
        )
        return aggregate(
            steps, initial_state, update_state, lambda state: state["least"]
        )

    alphabet = lit(char_class.alphabet)
    codes = transform(split(candidate, ""), lambda char: position(char, alphabet) - 1)
    return log2(lit(window)) - _let(codes, find_min_mass) / window


def _find_signature_spans(text: Column, rule: Signature) -> Column:
    def get_secret_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, rule.pattern, rule.group))
        return when(length >= rule.min_length, length)

    return _find_match_spans(text, rule.pattern, get_secret_length)


def _find_entropy_spans(
    text: Column, rule: CharacterClass, allowlist: tuple[str, ...]
) -> Column:
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist) or "(?!)"

    def get_secret_length(match: Column) -> Column:
        is_secret = ~match.rlike(allowlist_regex) & (
            max_window_entropy(match, rule) >= rule.min_entropy
        )
        return when(is_secret, F.length(match))

    charset = f"[{re.escape(rule.alphabet)}]"
    return _find_match_spans(
        text, f"(?<!{charset}){charset}{{{rule.window},}}", get_secret_length
    )


def _find_match_spans(
    text: Column, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans of the matches for which ``get_secret_length`` is not null.

    Spark does not return match positions, so they are derived from the lengths of the matches and
    the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            matches,
            _prefix_scan(segment_lengths, lambda acc, length: acc + length),
            lambda match, end: struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                (end - get_secret_length(match)).alias("secret_start"),
            ),
        )
        secrets = F.filter(spans, lambda span: span["secret_start"].isNotNull())
        return when(size(matches) > 0, secrets).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _replaced(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range covered by the sorted spans with ``mask``.

    ``substring`` scans code points from the start on every call, so the text is split into blocks
    and each call receives only the blocks it needs.
    """

    def build_masked_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                floor_div(offset, _BLOCK_LENGTH).cast("int") for offset in (start, end)
            )
            block_text = array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return substring(block_text, start % _BLOCK_LENGTH + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            start = span["secret_start"]
            return when(
                (i == 0) | (start > prev_end),
                concat(slice_text(prev_end, start), lit(mask)),
            )

        tail = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_LENGTH}}}"), 0)
    bindings = struct(
        blocks.alias("blocks"), _prefix_scan(spans["end"], greatest).alias("covered")
    )
    return _let(
        bindings, lambda bound: build_masked_text(bound["blocks"], bound["covered"])
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array.

    Uses doubling strides because appending one element at a time would be quadratic.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda total, i: when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    return _let(
        values,
        lambda initial: aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, scan_step
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
