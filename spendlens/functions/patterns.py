"""Keyword extraction for prefiltering expensive regexes with a cheap substring search.

Most transactions fail most patterns, so rejecting non-matches dominates the cost of tagging. A
pattern's keywords are literals, at least one of which must appear in every match. Text with no
keyword can be skipped; text with one must still be checked against the full pattern.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

# Every string contains the empty string, so this keyword set filters nothing out.
ANY_TEXT = frozenset({""})

# The supported subset of Java regex syntax. Patterns that use anything else, such as inline
# flags or backreferences, yield no keywords and are evaluated on every row.
_TOKEN = re.compile(
    r"""
      (?P<wildcard> [.^$] | [^ -~] | \\[bBdDsSwWnrt] | \[(?!\^?\])(?:[^\\\[\]]|\\[^Qc])+\] )
    | (?P<literal>  \\(?![A-Za-z0-9])[ -~] | [^\\\[\](){}|?*+] )
    | (?P<repeat>   (?:[?*+]|\{[0-9]+(?:,[0-9]*)?\})[?+]? )
    | (?P<group>    \((?!\?) | \(\?[:>] )
    | (?P<look>     \(\?<?[=!] )
    | (?P<close>    \) )
    | (?P<bar>      \| )
    | (?P<unknown>  . )
    """,
    re.VERBOSE,
)

_PREFILTER_CHARS = 4
_MAX_KEYWORD_LENGTH = 32
_MIN_WORDS_TO_MERGE = 4

Token = tuple[str, str]


@lru_cache(maxsize=4096)
def keywords(pattern: str) -> frozenset[str]:
    """Extract literals from a Java regex, at least one of which appears in any matching text."""
    tokens = _tokenize_pattern(pattern)
    return ANY_TEXT if tokens is None else _parse_group_keywords(iter(tokens))


def union_keywords(keyword_sets: Iterable[frozenset[str]]) -> frozenset[str]:
    """Union the keyword sets of alternatives, dropping keywords that have another as a prefix."""
    words = frozenset().union(*keyword_sets)
    return frozenset(
        w for w in words if not any(w[:end] in words for end in range(len(w)))
    )


def optimize_word_alternation(pattern: str) -> str:
    """Return a regex matching the same texts, with long literal alternations merged into a trie.

    Exclude lists accumulate words over time, and Java tries every alternative at every position.
    """
    alternatives: list[list[Token]] = [[]]
    depth = 0
    for kind, text in _tokenize_pattern(pattern) or ():
        depth += (kind in ("group", "look")) - (kind == "close")
        if kind == "bar" and depth == 0:
            alternatives.append([])
        else:
            alternatives[-1].append((kind, text))
    literals, non_literals = set(), []
    for tokens in alternatives:
        if 0 < len(tokens) <= _MAX_KEYWORD_LENGTH and all(
            kind == "literal" for kind, _ in tokens
        ):
            literals.add("".join(text[-1] for _, text in tokens))
        else:
            non_literals.append("".join(text for _, text in tokens))
    if len(literals) < _MIN_WORDS_TO_MERGE:
        return pattern
    return "|".join([build_keyword_regex(literals), *non_literals])


def build_keyword_regex(words: Collection[str]) -> str:
    """Build a Java regex whose first group captures the longest of ``words`` at each position.

    Matches are zero-width, so overlapping keywords are all found. Character classes for the first
    few characters reject most positions before the prefix trie is evaluated.
    """
    offsets = range(min(_PREFILTER_CHARS, *map(len, words)))
    prefilter = "".join(
        f"[{re.escape(''.join(sorted({w[i] for w in words})))}]" for i in offsets
    )
    return f"(?={prefilter})(?=({_build_trie_regex(sorted(words))}))"


def _tokenize_pattern(pattern: str) -> list[Token] | None:
    tokens = [(match.lastgroup, match.group()) for match in _TOKEN.finditer(pattern)]
    return None if any(kind == "unknown" for kind, _ in tokens) else tokens


def _build_trie_regex(words: list[str]) -> str:
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    if "" in words:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _parse_group_keywords(tokens: Iterator[Token]) -> frozenset[str]:
    """Consume tokens to the end of the current group and return that group's keywords."""
    alternatives: list[list[str | frozenset[str]]] = [[]]
    for kind, text in tokens:
        pieces = alternatives[-1]
        if kind == "close":
            break
        if kind == "bar":
            alternatives.append([])
        elif kind == "literal":
            pieces.append(text[-1])
        elif kind == "group":
            pieces.append(_parse_group_keywords(tokens))
        elif kind == "repeat":
            pieces[-1:] = [ANY_TEXT]
        else:
            if kind == "look":
                _parse_group_keywords(tokens)
            pieces.append(ANY_TEXT)
    return union_keywords(map(_select_best_keywords, alternatives))


def _select_best_keywords(pieces: list[str | frozenset[str]]) -> frozenset[str]:
    """Return the keywords of the required literal or group whose shortest keyword is longest."""
    candidates = [ANY_TEXT]
    for is_literal, run in groupby(pieces, key=lambda piece: isinstance(piece, str)):
        candidates += (
            [frozenset({"".join(run)[:_MAX_KEYWORD_LENGTH]})] if is_literal else run
        )
    return max(candidates, key=lambda words: min(map(len, words)))
