"""Boolean trigram queries derived from regular expressions.

Every match of an expression holds certain literal text: one word out of each of
several groups of alternatives.  A word implies its trigrams, so the query reads
"for every group, all trigrams of at least one of its words".
"""

from __future__ import annotations

# The standard library's own reading of an expression; it has no public name.
from re import _constants as op
from re import _parser as reader

#: Alternatives that may be spelt out for one stretch of an expression.
MOST_WORDS = 64
#: Characters of a class that are spelt out; larger classes count as any text.
MOST_CHARACTERS = 4

Words = frozenset[str]
NOTHING: Words = frozenset({""})


def _characters(members: list) -> Words | None:
    """The characters of a small class, in lower case, or None."""
    found = set()
    for kind, value in members:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE and value[1] - value[0] < MOST_CHARACTERS:
            found.update(range(value[0], value[1] + 1))
        else:
            return None
    # Beyond ASCII, a letter's two cases need not have the same length.
    return frozenset(chr(c).lower() for c in found) if len(found) <= MOST_CHARACTERS and max(found) < 128 else None


def _read_part(kind: object, value: object) -> tuple[Words | None, list[Words]]:
    """All texts that a part can match, or None if they are too many, and groups of words that it needs then."""
    if kind is op.LITERAL:
        return _characters([(kind, value)]), []
    if kind is op.IN:
        return _characters(value), []
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return NOTHING, []
    if kind is op.SUBPATTERN:
        return _read_all(value[-1])
    if kind is op.ATOMIC_GROUP:
        return _read_all(value)
    if kind is op.BRANCH:
        found = [_read_all(branch) for branch in value[1]]
        if all(texts is not None for texts, _ in found):
            return frozenset().union(*[texts for texts, _ in found]), []
        needed = [[texts] if texts is not None else groups for texts, groups in found]
        # One group of each branch; a branch that needs nothing leaves nothing to ask for.
        return None, [frozenset().union(*[_strictest(groups) for groups in needed])] if all(needed) else []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, body = value
        texts, groups = _read_all(body)
        if (least, most) == (0, 1) and texts is not None:
            return texts | NOTHING, []
        if (least, most) == (1, 1):
            return texts, groups
        return None, ([texts] if texts is not None else groups) if least else []
    return None, []


def _strictest(groups: list[Words]) -> Words:
    """The group whose shortest word is longest."""
    return max(groups, key=lambda words: min(map(len, words)))


def _read_all(parts: object) -> tuple[Words | None, list[Words]]:
    """:func:`_read_part` for parts in a row."""
    groups, run, whole = [], NOTHING, True
    for kind, value in parts:
        texts, needed = _read_part(kind, value)
        if texts is not None and len(run) * len(texts) <= MOST_WORDS:
            run = frozenset(a + b for a in run for b in texts)
            continue
        groups += [run, *needed]
        run, whole = texts if texts is not None else NOTHING, False
    return (run, []) if whole else (None, [*groups, run])


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """For every group of alternatives, the trigrams of each; empty if no trigram is mandatory.

    Trigrams are in lower case, to be looked up in texts in lower case.  An
    alternative that needs all that another needs, and more, is left out.
    """
    texts, groups = _read_all(reader.parse(pattern))
    query = []
    for words in [texts] if texts is not None else groups:
        if min(map(len, words)) < 3:
            continue
        grams = {frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in words}
        query.append(sorted(sorted(own) for own in grams if not any(other < own for other in grams)))
    return query
