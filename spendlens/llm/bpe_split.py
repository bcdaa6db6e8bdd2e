"""Pre-tokenize text into the pieces that byte-level BPE encodes independently."""

import re
from itertools import accumulate, pairwise

import regex

# The vocabulary's split pattern: each match is a piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0. The regex module recognises them, but tiktoken
# does not and splits them like punctuation.
_NEW_UNICODE_LETTERS = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2"
    r"\uA7F1\uAB6C\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2\U00016FF3\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_NEW_UNICODE_NUMBERS = (
    r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016FF4-\U00016FF6"
)

_PIECE_REGEX = regex.compile(SPLIT_PATTERN)
# Match a simple range first so ASCII characters skip the long character class.
_NEW_UNICODE_REGEX = re.compile(
    rf"[^\x00-\x7f](?<=[{_NEW_UNICODE_LETTERS}{_NEW_UNICODE_NUMBERS}])"
)


def pretokenize(text: str) -> list[str]:
    """Apply the split pattern as tiktoken does. The pieces concatenate to the original text."""
    masked, num_replaced = _NEW_UNICODE_REGEX.subn("\N{REPLACEMENT CHARACTER}", text)
    pieces = _PIECE_REGEX.findall(masked, concurrent=False)
    if not num_replaced:
        return pieces
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pieces), initial=0))
    ]
