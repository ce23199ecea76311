"""A lexer for assignments in source code and configuration files, with constant propagation.

The lexer is language-agnostic and recognizes common syntax: ``name = value``, ``name: value``, ``:=``, ``=>``,
``+=``, quoted and indexed names, type annotations, ``<name>value</name>``, concatenation, and ``${name}`` or
``{name}`` string interpolation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<content>[^<\n]++)</(?P=tag)>
    | (?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)["']?\]?
      (?:[ \t]*+:[ \t]*+&?(?:str|bytes|[Ss]tring|Final|Optional)(?:\[\w++\])?(?=[ \t]*+=))?
      [ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?!:|//))
    """,
    re.VERBOSE | re.ASCII,
)
_TERM_PATTERN = re.compile(
    r"""
    [ \t]*+(?:\(\s*+)?
    (?:
        [bfruBFRU]{0,2}(?P<quote>\"{3}|'{3}|["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | \$\{?(?P<variable>[A-Za-z_]\w*+)\}?
      | (?P<bare>[\w/.~!@%^*-](?:[\w/.~!@\#%^*-]|\+(?!["'`]))*+(?:={1,2}(?!\S))?)(?P<call>[(\[])?
    )
    """,
    re.VERBOSE | re.ASCII,
)
_CONCAT_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|[ \t]*+(?=["'])|(?=\$)"""
)
_PLACEHOLDER_PATTERN = re.compile(
    r"\$?\{(?P<braced>[A-Za-z_][\w.]*+)\}|\$(?P<plain>[A-Za-z_]\w*+)", re.ASCII
)
_RECEIVER_PREFIX_PATTERN = re.compile(r"^(?:self|this|cls)\.")


class Literal(NamedTuple):
    """The span of a literal, as code point offsets into the source text."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assignment's target name, its literals, and the indices of the earlier assignments it references."""

    name: str
    literals: list[Literal]
    references: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Parse all assignments in source order. Variable references resolve to their most recent assignment."""
    assignments: list[Assignment] = []
    scope: dict[str, int] = {}
    for target in _TARGET_PATTERN.finditer(text):
        name = _RECEIVER_PREFIX_PATTERN.sub("", target["tag"] or target["name"])
        if target["tag"]:
            parts = list(_parse_string_parts(text, *target.span("content"), scope))
        else:
            parts = list(_parse_value_parts(text, target.end(), scope))
        if target["operator"] == "+=" and name in scope:
            parts.append(scope[name])
        scope[name] = len(assignments)
        literals = [part for part in parts if isinstance(part, Literal)]
        assignments.append(
            Assignment(
                name, literals, [part for part in parts if isinstance(part, int)]
            )
        )
    return assignments


def _parse_value_parts(
    text: str, position: int, scope: dict[str, int]
) -> Iterator[Literal | int]:
    """Yield the literals and references in a concatenation, stopping at the first non-constant term."""
    while (term := _TERM_PATTERN.match(text, position)) and not term["call"]:
        if term["quote"]:
            yield from _parse_string_parts(text, *term.span("string"), scope)
        else:
            names = [
                _RECEIVER_PREFIX_PATTERN.sub("", name)
                for name in (term["variable"] or term["bare"]).split("+")
            ]
            if all(name in scope for name in names):
                yield from (scope[name] for name in names)
            elif term["bare"]:
                yield Literal(*term.span("bare"), quoted=False)
                return
        if not (concat_match := _CONCAT_PATTERN.match(text, term.end())):
            return
        position = concat_match.end()


def _parse_string_parts(
    text: str, start: int, end: int, scope: dict[str, int]
) -> Iterator[Literal | int]:
    """Split a string at its placeholders. An undefined ``$name`` stays literal, since passwords can contain ``$``."""
    for placeholder in _PLACEHOLDER_PATTERN.finditer(text, start, end):
        name = _RECEIVER_PREFIX_PATTERN.sub(
            "", placeholder["braced"] or placeholder["plain"]
        )
        if placeholder["braced"] or name in scope:
            if start < placeholder.start():
                yield Literal(start, placeholder.start(), quoted=True)
            if name in scope:
                yield scope[name]
            start = placeholder.end()
    if start < end:
        yield Literal(start, end, quoted=True)
