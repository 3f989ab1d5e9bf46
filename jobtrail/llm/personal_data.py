"""Detect and redact personal data (PII) using only built-in column functions.

Four fixed rules match well-formed addresses and numbers. Looser patterns generate additional candidate spans, which
may overlap and include many false positives; boosted trees score each one from its format and context. The trees are
compiled to a SQL expression, so detection is a single projection. Every regex runs in linear time and constant stack
space on any input.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    element_at,
    exists,
    explode_outer,
    expr,
    flatten,
    floor,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from jobtrail.llm.arrays import bind, running
from jobtrail.llm.boosting import BoostedTrees, fit_trees
from jobtrail.llm.texts import whole_text
from jobtrail.llm.thresholds import find_best_threshold

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
RULE_KINDS = KINDS[:4]
_CONTEXT_CHARS = 32
_BLOCK_CHARS = 1024


class CandidateGenerator(NamedTuple):
    """A regex for candidate spans. Every match contains one of the ``signs`` substrings, used as a cheap prefilter."""

    kind: str
    signs: tuple[str, ...]
    pattern: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string modulo 10, which is 0 for a valid card number."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        regexp_extract_all(reverse(digits), lit("."), 0).cast("array<int>"),
        lambda digit, index: when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & (
        luhn_remainder(_extract_digits(value)) == 0
    )


_DIGITS = tuple("0123456789")
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
# Each rule finds the leftmost non-overlapping matches and drops those that fail its validator. The lookbehinds are
# only an optimization: a match that failed at the start of a run of characters cannot succeed in the middle of it.
_RULES: dict[CandidateGenerator, Callable[[Column], Column]] = {
    CandidateGenerator(
        "email",
        ("@",),
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ): isnotnull,
    CandidateGenerator(
        "ip", _DIGITS, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
    ): _is_valid_ipv4,
    CandidateGenerator(
        "card", _DIGITS, r"[0-9](?:[ -]?[0-9])++"
    ): _is_valid_card_number,
    CandidateGenerator(
        "phone", _DIGITS, r"\+[0-9][ ().0-9-]+[0-9]"
    ): lambda value: length(_extract_digits(value)).between(8, 15),
}

_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| AT | at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| DOT | dot |\.)"
_EMAIL_MARKERS = ("@", "[", "(", "{", " dot ", " DOT ")
_MAILBOX_PATTERN = (
    rf"(?<![\pL\pN_%+-])[\pL\pN_%+-]++(?:{_DOT_PATTERN}[\pL\pN_%+-]++){{0,3}}+"
)
_GROUPED_CARD_PATTERN = r"[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?"
_CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _EMAIL_MARKERS,
        rf"{_MAILBOX_PATTERN}{_AT_PATTERN}[\pL\pN-]++(?:{_DOT_PATTERN}[\pL\pN-]++){{1,8}}+",
    ),
    CandidateGenerator(
        "ip", _DIGITS, r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?!\w)"
    ),
    CandidateGenerator(
        "ip",
        _DIGITS,
        rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])",
    ),
    CandidateGenerator(
        "card",
        _DIGITS,
        rf"(?<![0-9])(?:[0-9]{{13,19}}|{_GROUPED_CARD_PATTERN})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGITS,
        r"(?<![0-9])[+(]{0,2}[0-9](?:(?:[./-]|\) ?| ?\(| )?[0-9]){6,14}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        _DIGITS,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "national_id", _DIGITS, r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
)

# Keywords that indicate a kind of PII or a non-personal number, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "mail": "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "host": "ip|ipv[46]|host|server|client|address|adresse|login",
    "card": "card|visa|mastercard|amex|credit|debit|cc|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|dial|telefon|handy|tél|téléphone|teléfono|móvil",
    "bank": "iban|account|bank|transfer|konto|compte|cuenta",
    "person": "ssn|social security|taxpayer|tax id|national id",
    "thing": "order|invoice|ref|serial|isbn|sku|ean|tracking|ticket|version|build|release|timestamp|total|price"
    "|bestellung|rechnung|commande|facture|pedido|factura",
}
# Maps each feature name to a SQL expression over the candidate ``c``.
_FEATURE_EXPRESSIONS = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in KINDS},
    "n_chars": "length(c.value)",
    "n_digits": "regexp_count(c.value, '[0-9]')",
    "n_groups": "regexp_count(c.value, '[0-9]+')",
    "n_spaces": "regexp_count(c.value, ' ')",
    "n_dashes": "regexp_count(c.value, '-')",
    "n_dots": "regexp_count(c.value, '[.]')",
    "n_colons": "regexp_count(c.value, ':')",
    "first_group": "length(regexp_substr(c.value, '[0-9]+'))",
    "last_group": "length(regexp_substr(reverse(c.value), '[0-9]+'))",
    "passes_luhn": "c.passes_luhn",
    "has_dial_prefix": "c.value rlike '^[+(0]'",
    "has_brackets": r"c.value rlike r'[\[({]'",
    "has_double_colon": "contains(c.value, '::')",
    "has_long_hex_group": r"c.value rlike r'\p{XDigit}{3}'",
    "has_spelled_dot": r"c.value rlike r'(?i)\bdot\b'",
    "has_plain_at": "contains(c.value, ' at ')",
    "has_large_octet": "c.value rlike '25[6-9]|2[6-9][0-9]|[3-9][0-9][0-9]'",
    "has_domain_ending": r"c.value rlike r'(?i)\W(com|org|net|edu|gov|info|[a-z]{2})$'",
    "is_date": r"c.value rlike r'^\(?(\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})(?!\d)'",
    "is_years": r"c.value rlike r'^\(?(1[89]|20)\d\d(\D+(1[89]|20)\d\d)+$'",
    "is_thousands": r"c.value rlike r'^\d{1,3}([ .]\d{3})+$'",
    "is_attached_before": r"c.before rlike r'[\pL\pN#$€£_]\z|[\pL\pN][/-]\z|\pN[ .,:]\z'",
    "is_attached_after": r"c.after rlike r'^([\pL\pN%_]|[ .,:/-]\pN)'",
    **{
        f"follows_{category}": rf"c.before rlike r'(?iU)\b({keywords})\b\D*\z'"
        for category, keywords in _CONTEXT_KEYWORDS.items()
    },
}


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees and, for each kind, the minimum probability to accept a candidate."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_span_model(examples: DataFrame, max_groups: int = 100_000) -> SpanModel:
    """Fit the model on rows with a ``text`` and its labeled ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a labeled span. Candidates are grouped by feature vector, and the
    ``max_groups`` largest groups are used. Three quarters of the texts train the trees; the rest are held out to
    tune the thresholds. With no examples, the model detects nothing beyond the fixed rules.
    """
    candidate = col("candidate")
    is_positive = exists("spans", lambda span: _place(span) == _place(candidate))
    groups = (
        examples.select(
            "spans",
            "text",
            explode_outer(bind(whole_text(), _generate_candidates)).alias("candidate"),
        )
        .groupBy(
            candidate.kind.alias("kind"),
            candidate.features.alias("features"),
            (pmod(xxhash64("text"), lit(4)) == 0).alias("held_out"),
        )
        .agg(count_if(is_positive).alias("n_right"), count(candidate).alias("n"))
        .filter(col("n") > 0)
        .orderBy(desc("n"), "features", "held_out")
        .take(max_groups)
    )
    trees = fit_trees(
        [
            (group.features, group.n_right, group.n)
            for group in groups
            if not group.held_out
        ]
    )

    def tune_threshold(kind: str) -> float:
        holdout = [group for group in groups if group.held_out and group.kind == kind]
        return find_best_threshold(
            [
                (trees.probability(group.features), group.n_right, group.n)
                for group in holdout
            ]
        )

    return SpanModel(trees, {kind: tune_threshold(kind) for kind in KINDS})


def find_personal_data(
    documents: DataFrame, model: SpanModel, column: str = "text"
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in each row's full text, without a shuffle.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``score`` and a ``by_rule`` flag.
    Rule-based spans score 1 and are always kept. Model spans are kept if they meet the threshold for their kind and
    are not contained in another span; for identical offsets, the highest score is kept. Spans are sorted by start,
    then by descending length.

    Null or empty text yields no spans. Duplicate rows get the same result, and other columns are preserved.
    """
    return documents.withColumn(
        "personal_data",
        bind(whole_text(column), lambda text: _detect_spans(text, model)),
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel, column: str = "text"
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts with no spans (including nulls) and other columns are unchanged.
    """

    def redact(text: Column) -> Column:
        return bind(
            _detect_spans(text, model),
            lambda spans: when(size(spans) > 0, _redact_spans(text, spans)),
        )

    return documents.withColumn(
        column, coalesce(bind(whole_text(column), redact), col(column))
    )


def _place(span: Column) -> Column:
    return concat_ws(":", span.kind, span.start, span.end)


def _split_on_matches(
    text: Column, generators: Collection[CandidateGenerator]
) -> Column:
    """Return the ``kind``, matched ``values`` and surrounding text (``gaps``) for each generator that matches."""

    def split_on_pattern(generator: CandidateGenerator) -> Column:
        values = regexp_extract_all(text, lit(generator.pattern), 0)
        gaps = split(text, generator.pattern)
        parts = struct(
            lit(generator.kind).alias("kind"),
            values.alias("values"),
            gaps.alias("gaps"),
        )
        return when(text.rlike(generator.pattern), parts)

    def prefilter_and_split(markers: tuple[str, ...]) -> Column:
        splits = [
            split_on_pattern(generator)
            for generator in generators
            if generator.signs == markers
        ]
        return when(
            exists(lit(list(markers)), lambda marker: text.contains(marker)),
            array(*splits),
        )

    splits_by_markers = map(
        prefilter_and_split, dict.fromkeys(generator.signs for generator in generators)
    )
    return array_compact(flatten(array_compact(array(*splits_by_markers))))


def _find_matches(text: Column, generators: Collection[CandidateGenerator]) -> Column:
    """Return each match with its offsets and context. Offsets are cumulative sums of gap and match lengths."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            running(segment_lengths, lambda left, right: left + right),
            lambda end, index: struct(
                parts["kind"].alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(
                    concat_ws("", gaps[index + 1], get(values, index + 1)), lit(2)
                ).alias("after"),
            ),
        )

    return flatten(transform(_split_on_matches(text, generators), locate_matches))


def _apply_higher_order_function(
    function_name: str, candidates: Column, body_sql: str
) -> Column:
    """Apply a higher-order function to the candidates, with a SQL lambda body that refers to each one as ``c``."""
    return call_function(function_name, candidates, expr(f"c -> {body_sql}"))


def _generate_candidates(text: Column) -> Column:
    """Return the spans matched by the candidate generators, each with its ``features``."""
    candidates = transform(
        _find_matches(text, _CANDIDATE_GENERATORS),
        lambda match: match.withField(
            "passes_luhn", luhn_remainder(_extract_digits(match.value)) == 0
        ),
    )
    features_sql = ", ".join(
        f"coalesce(int({feature}), 0)" for feature in _FEATURE_EXPRESSIONS.values()
    )
    return _apply_higher_order_function(
        "transform",
        candidates,
        f"struct(c.kind, c.start, c.end, array({features_sql}) as features)",
    )


def _find_rule_spans(text: Column) -> Column:
    def is_valid(match: Column) -> Column:
        return coalesce(
            *[
                when(match.kind == rule.kind, validator(match.value))
                for rule, validator in _RULES.items()
            ]
        )

    matches = F.filter(_find_matches(text, _RULES), is_valid)
    return _apply_higher_order_function(
        "transform",
        matches,
        "struct(c.kind, c.start, c.end, 1D as score, true as by_rule)",
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    span_sql = f"struct(c.kind, c.start, c.end, {model.trees.sql('c.features')} as score, false as by_rule)"
    scored_spans = _apply_higher_order_function(
        "transform", _generate_candidates(text), span_sql
    )
    thresholds = create_map(
        *[lit(part) for entry in model.thresholds.items() for part in entry]
    )
    sortable_spans = transform(
        concat(
            _find_rule_spans(text),
            F.filter(scored_spans, lambda span: span.score >= thresholds[span.kind]),
        ),
        lambda span: struct(
            span.start, -span.end, ~span.by_rule, -span.score, span.alias("span")
        ),
    )

    def drop_nested_spans(spans: Column) -> Column:
        return bind(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, index: span.by_rule | (span.end > max_ends[index])
            ),
        )

    return bind(sort_array(sortable_spans)["span"], drop_nested_spans)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each sorted span, followed by the overall maximum."""
    return array_prepend(running(spans["end"], greatest), 0)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans with placeholders.

    The text is split into blocks first, because a substring by code point offset scans from the start of the string.
    """

    def build_redacted_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block = floor(start / _BLOCK_CHARS)
            last_block = floor(end / _BLOCK_CHARS)
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return substring(block_text, start % _BLOCK_CHARS + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= max_ends[index],
                concat(slice_text(max_ends[index], span.start), placeholder),
            )

        trailing_text = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    return bind(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        lambda blocks: bind(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(blocks, max_ends),
        ),
    )
