"""Extract the literal substrings that a regular expression requires, for use as index keys."""

from __future__ import annotations

import re
import sys
from itertools import groupby

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(
    r"""(?P<opening> \( (?:\?:)? (?!\?) ) | (?P<closing> \) ) | (?P<bar> \| )
      | (?P<optional> (?: [*?] | \{0+ (?:,[0-9]*)? \} ) [?+]? )
      | (?P<repeated> (?: \+ | \{[0-9]+ (?:,[0-9]*)? \} ) [?+]? )
      | (?P<wildcard> [.^$] | \\[dDsSwWbB] | \[ \^?+ (?: [^\[\]\\] | \\[dDsSwW] | \\[^A-Za-z0-9] )+ \] )
      | (?P<character> \\[^A-Za-z0-9] | [^\\\[{(] )
      | (?P<unknown> . )""",
    re.VERBOSE | re.DOTALL,
)

Clause = list[str]
# A single literal character, or the clauses of a non-literal subexpression.
_Item = str | list[Clause]


def extract_required_literals(pattern: str) -> list[Clause]:
    """Return clauses such that every match of a valid pattern contains at least one literal from each.

    Flags, lookaround, quoting and other unsupported syntax yield no clauses, which is always safe.
    """
    group_stack: list[list[list[_Item]]] = [[[]]]
    for token in _TOKEN_PATTERN.finditer(pattern):
        items = group_stack[-1][-1]
        match token.lastgroup:
            case "character":
                items.append(token[0][-1])
            case "wildcard":
                items.append([])
            case "optional" if items:
                items[-1] = []
            case "repeated" if items:
                items[-1] = _sequence_clauses(items[-1:])
            case "bar":
                group_stack[-1].append([])
            case "opening":
                group_stack.append([[]])
            case "closing" if len(group_stack) > 1:
                clauses = _alternation_clauses(group_stack.pop())
                group_stack[-1][-1].append(clauses)
            case _:
                return []
    return _alternation_clauses(group_stack[0])


def _sequence_clauses(items: list[_Item]) -> list[Clause]:
    clauses = []
    for is_literal, run in groupby(items, lambda item: isinstance(item, str)):
        clauses += (
            [["".join(run)]]
            if is_literal
            else [clause for item in run for clause in item]
        )
    return clauses


def _alternation_clauses(branches: list[list[_Item]]) -> list[Clause]:
    branch_clauses = list(map(_sequence_clauses, branches))
    if len(branch_clauses) == 1 or not all(branch_clauses):
        return min(branch_clauses, key=len)
    most_selective = (
        max(clauses, key=lambda clause: min(map(len, clause)))
        for clauses in branch_clauses
    )
    return [sorted({literal for clause in most_selective for literal in clause})]
