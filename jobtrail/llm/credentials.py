"""Detect secrets from the names they are assigned to.

Three regex rules catch the obvious cases. In addition, source code and configuration are lexed into assignments,
constants are propagated through variables, and each literal is scored by the most sensitive name it flows into.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobtrail.llm.texts import with_computed_columns

# Maps each kind to (pattern, match group to check, minimum length of that group).
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f][0-9a-f]{23,}"), 0, 24),
}
KINDS = (*RULES, "literal")

# How strongly the last one or two words of an identifier indicate a secret.
_SENSITIVE_SUFFIX_WEIGHTS = (
    (re.compile(r"(?:password|passwd|passphrase|secret|credentials?|\bpwd)$"), 1.0),
    (
        re.compile(
            r"(?:access|account|api|app|auth|client|encryption|master|private|secret|signing) ?key$"
        ),
        1.0,
    ),
    (re.compile(r"(?:token|\bauth|authorization|bearer|\bjwt|\bpass|\bpw)$"), 0.8),
    (re.compile(r"\b(?:key|salt|signature|cookie)$"), 0.55),
)
# Suffixes that do not change what an identifier holds, unlike "file", "length" or "url".
_NEUTRAL_WORDS = frozenset(
    "b base default dev hex live new old plain prod raw str string test text val value".split()
)
_PLACEHOLDER_PATTERN = re.compile(
    r"(?:none|null|nil|true|false|undefined|required|optional|redacted|string|x+|\W+|<.*>|\[.*\]|%\w+%?)$"
    r"|your[ _-]|change[ _-]?me|placeholder|example$|todo$|https?://|\.{0,2}/[a-z]+/",
    re.IGNORECASE,
)

_IDENTIFIER_PATTERN = r"[A-Za-z_][\w.-]{0,127}"
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT_SYNTAX_PATTERN = re.compile(r"[=:(<]|#define")
# Supported assignment syntaxes. Each alternative captures only the target name and ends where the value starts.
_ASSIGNMENT_TARGET_PATTERN = re.compile(
    rf"""
      \b(?:name|key)["']?[ ]?[:=][ ]?["']?({_IDENTIFIER_PATTERN})["']?,?\s{{1,80}}["']?value["']?[ ]?[:=]    # name: x, value:
    | (?<![\w.])({_IDENTIFIER_PATTERN})[ ]?:[ ]?&?(?:str|[Ss]tring|bytes|Final(?:\[\w+\])?)[ ]?=(?!=)       # x: str =
    | (?<![\w.])({_IDENTIFIER_PATTERN})["']?\]?[ \t]{{0,80}}(?::=|=>|=(?!=)|:(?!//|:))                      # x = and "x":
    | \b(?:set|with)_?({_IDENTIFIER_PATTERN})\(                                                             # setX(
    | \([ ]?["']({_IDENTIFIER_PATTERN})["'][ ]?,                                                            # put("x",
    | <({_IDENTIFIER_PATTERN})>                                                                             # <x>
    | \#define[ ]+({_IDENTIFIER_PATTERN})[ ]
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND_PATTERN = re.compile(
    r"""
    [ \t]*(?:\(\s*)?
    (?: [bfru]{0,2}(?: "{3}(?P<block>(?s:.*?))"{3} | '{3}(?P<single_block>(?s:.*?))'{3}
                     | "(?P<double>(?:[^"\\\n]|\\.)*)" | '(?P<single>(?:[^'\\\n]|\\.)*)' | `(?P<template>[^`\n]*)` )
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])+)(?P<call>[(\[])? )
    """,
    re.VERBOSE,
)
_CONCATENATION_PATTERN = re.compile(r"""[ \t]*\+\s*|[ \t]+\.[ \t]+|[ \t]+(?=["'])""")
_INTERPOLATION_PATTERN = re.compile(
    r"\$?\{\{? ?([A-Za-z_][\w.]*) ?\}\}?|\$([A-Za-z_]\w*)"
)
_VARIABLE_REFERENCE_PATTERN = re.compile(r"\$?[A-Za-z_]+(?:\.[A-Za-z_]\w*)*")
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]*:([^\s/@]+)@")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(eq=False)
class _Assignment:
    """An assigned value: its literal spans, the earlier assignments it references, and their combined character set."""

    sensitivity: float
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Assignment"] = field(default_factory=list)
    characters: set[str] = field(default_factory=set)
    score: float = 0.0


def find_secrets(
    documents: DataFrame, column: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add a ``secrets`` column listing the secrets found in each row's full text, without a shuffle.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``score``. Matches of
    `RULES` score 1 and are always reported, even where kinds overlap. A ``literal`` is reported if it scores at
    least ``threshold`` and no rule match covers it. Secrets are sorted by start offset, then in `KINDS` order.

    Null or empty text yields no secrets. Duplicate rows get the same result; columns other than ``secrets`` pass through.
    """
    schema = "secrets array<struct<kind: string, start: int, end: int, score: double>>"
    return with_computed_columns(
        documents,
        column,
        schema,
        lambda texts: ((scan(text, threshold),) for text in texts),
    )


def scan(text: str, threshold: float = 0.5) -> list[Span]:
    """Return the spans of the secrets in a single text."""
    spans = [
        Span(kind, *match.span(), 1.0)
        for kind, (pattern, group, min_length) in RULES.items()
        if kind != "assign" or "=" in text or ":" in text
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    spans += [span for span in _score_literals(text) if span.score >= threshold]
    secrets, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), -span.end)
    ):
        if span.kind in RULES or span.end > max_end:
            secrets.append(span)
            max_end = max(max_end, span.end)
    return secrets


def _score_literals(text: str) -> Iterator[Span]:
    """Yield scored literal spans, propagating each assignment's score back to the constants it references."""
    for assignment in reversed(list(_parse_assignments(text))):
        score = max(
            assignment.score,
            assignment.sensitivity * _score_value_complexity(assignment.characters),
        )
        for source in assignment.sources:
            source.score = max(source.score, score)
        yield from (
            Span("literal", start, end, score) for start, end in assignment.literals
        )


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
    while words and words[-1] in _NEUTRAL_WORDS:
        words.pop()
    normalized = " ".join(words)
    weights = (
        weight
        for suffix, weight in _SENSITIVE_SUFFIX_WEIGHTS
        if suffix.search(normalized) and "public" not in words
    )
    return max(weights, default=0.0)


def _score_value_complexity(characters: set[str]) -> float:
    """Score how password-like a value is, from 0 to 1, by its number of distinct characters and character classes."""
    if len(characters) < 4:
        return 0.0
    predicates = (
        str.islower,
        str.isupper,
        str.isdigit,
        lambda char: not char.isalnum() and char not in " ._-",
    )
    n_classes = sum(any(map(predicate, characters)) for predicate in predicates)
    complexity = min(1.0, 0.1 * math.log2(len(characters)) + 0.25 * n_classes)
    return complexity * (
        0.45 if " " in characters and not any(map(str.isdigit, characters)) else 1
    )


def _parse_assignments(text: str) -> Iterator[_Assignment]:
    """Yield assignments in text order, then URL passwords. Names resolve to their latest value; leading prose is skipped."""
    constants: dict[str, _Assignment] = {}
    syntax_match = _ASSIGNMENT_SYNTAX_PATTERN.search(text)
    position = (
        text.rfind("\n", 0, syntax_match.start()) + 1 if syntax_match else len(text)
    )
    while target := _ASSIGNMENT_TARGET_PATTERN.search(text, position):
        name = target[target.lastindex]
        assignment = _Assignment(_score_name_sensitivity(name))
        position = _parse_value(text, target, assignment, constants)
        constants[name] = constants[name.rpartition(".")[2]] = assignment
        yield assignment
    for url_match in _URL_PASSWORD_PATTERN.finditer(text):
        assignment = _Assignment(1.0)
        _add_literal(text, *url_match.span(1), assignment, constants)
        yield assignment


def _parse_value(
    text: str,
    target: re.Match,
    assignment: _Assignment,
    constants: dict[str, _Assignment],
) -> int:
    """Lex the operands after ``target`` into ``assignment`` and return the offset at which to resume scanning.

    Scanning resumes inside the last string, since strings can contain settings too, as in ``"Server=db;Password=..."``.
    """
    resume_offset = position = target.end()
    is_code = target[0].endswith((" =", "(", ",", ":=", "=>"))
    while operand := _OPERAND_PATTERN.match(text, position):
        kind = operand.lastgroup
        if kind == "call":
            return operand.start("call")
        value = operand[kind]
        resume_offset = operand.end() if kind == "bare" else operand.start(kind)
        if kind == "bare" and (
            value.endswith(":") or text.startswith(" =", operand.end())
        ):
            return operand.start(kind)
        names = (
            [name.removeprefix("$").rpartition(".")[2] for name in value.split("+")]
            if kind == "bare"
            else []
        )
        if names and all(name in constants for name in names):
            for name in names:
                _add_source(constants[name], assignment)
        elif not (
            kind == "bare"
            and _VARIABLE_REFERENCE_PATTERN.fullmatch(value)
            and (is_code or _has_continuation(text, operand.end()))
        ):
            _add_literal(text, *operand.span(kind), assignment, constants)
        if not (concat_match := _CONCATENATION_PATTERN.match(text, operand.end())):
            break
        position = concat_match.end()
    return resume_offset


def _has_continuation(text: str, position: int) -> bool:
    """Return whether a sentence or call continues after a bare word, meaning the word is not a config value."""
    return (
        text[position : position + 1] in (",", ")")
        or text[position : position + 2].lstrip(" ").isalpha()
    )


def _add_source(source: _Assignment, assignment: _Assignment) -> None:
    assignment.sources.append(source)
    assignment.characters |= source.characters


def _add_literal(
    text: str,
    start: int,
    end: int,
    assignment: _Assignment,
    constants: dict[str, _Assignment],
) -> None:
    """Add a literal and any constants it interpolates to the assignment, ignoring placeholders."""

    def resolve(reference: re.Match) -> str:
        name = reference[reference.lastindex]
        if name in constants:
            _add_source(constants[name], assignment)
        return (
            ""
            if name in constants or reference[1] or reference[0] == reference.string
            else reference[0]
        )

    literal = _INTERPOLATION_PATTERN.sub(resolve, text[start:end])
    if literal and not _PLACEHOLDER_PATTERN.match(literal):
        assignment.literals.append((start, end))
        assignment.characters.update(literal)
