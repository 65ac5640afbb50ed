"""Text expressions: cleaning, tokens, hashtags, mentions, links and code points.

All functions map a string ``Column`` to a ``Column`` with built-in Spark
expressions (Java regular expressions), so they run inside the JVM, in batch
and streaming alike. NULL input gives NULL output.

Patterns spell Unicode white space out as a class instead of relying on a
regex flag, so the same pattern means the same thing in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
NOT_WS = f"[^{WS}]"
WORD_CHAR = r"[\p{L}\p{N}_]"

# Standard cleaning, applied in order: deletions, then every run of
# characters that are neither letters nor marks becomes one space.
STANDARD_DELETIONS = [
    f"http{NOT_WS}+",
    rf"bit\.ly/{NOT_WS}+",
    r"\[link\]",
    f"(RT[{WS}])?@[A-Za-z0-9_]+",
    rf"#{WORD_CHAR}+",
    r"\x{FE0F}",
]
NON_LETTER_RUN = r"[^\p{L}\p{M}]+"

# The original cleaner's steps (compat mode), in order.
COMPAT_URL = f"http{NOT_WS}+"
COMPAT_SHORT_URL = f"(?s)bit.ly/{NOT_WS}+"
COMPAT_TRIM_CHARS = "[link]"
COMPAT_RETWEET = f"RT[{WS}]@[A-Za-z]+[-A-Za-z0-9_]+"
COMPAT_MENTION = "@[A-Za-z]+[-A-Za-z0-9_]+"
# ASCII punctuation except '#' and backslash, plus the bullet and 'â'.
COMPAT_PUNCT_RUN = r"""[!"$%&'()*+,\-./:;<=>?\[\]^_`{|}~•@â]+"""
COMPAT_DIGIT = "[0-9]"
COMPAT_HASHTAG = "#[A-Za-z]+[-A-Za-z0-9_]+"
COMPAT_WORD_MENTION = rf"@{WORD_CHAR}+"
# The emoji ranges of the original cleaner (the last one also spans CJK text).
COMPAT_EMOJI = (r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}"
                r"\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}-\x{1F251}]")

HASHTAG = rf"#{WORD_CHAR}+"
TRACK_TOKEN = rf"#?{WORD_CHAR}+"
LETTER_RUN = r"\p{L}+"
MENTION = r"(?<![\p{L}\p{N}_])@([A-Za-z0-9_]+)"
LINK_HOST = rf"https?://([^{WS}/?#]+)"
# Emoji blocks counted by usage reports: misc symbols and pictographs,
# emoticons, transport, supplemental symbols, regional indicators, and the
# misc symbols / dingbats blocks.
EMOJI_POINT = (r"[\x{1F300}-\x{1F5FF}\x{1F600}-\x{1F64F}\x{1F680}-\x{1F6FF}"
               r"\x{1F900}-\x{1F9FF}\x{1F1E6}-\x{1F1FF}\x{2600}-\x{27BF}]")
# The notebook tokenizer blanks these characters before splitting.
NOTEBOOK_BLANKED = "\"'()\\."
# A token bears a hashtag when a '#' not preceded by a word character is
# followed by word characters that include an ASCII letter.
NOTEBOOK_HASHTAG = r"(?<![\p{L}\p{N}_])#[\p{L}\p{N}_]*[A-Za-z][\p{L}\p{N}_]*"
ASCII_WS = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_standard(text) -> Column:
    """Standard cleaning: drop links, ``[link]``, mentions, hashtags and U+FE0F,
    then keep only letters and marks, single-spaced and trimmed."""
    c = _col(text)
    for pattern in STANDARD_DELETIONS:
        c = F.regexp_replace(c, pattern, "")
    return F.trim(F.regexp_replace(c, NON_LETTER_RUN, " "))


def clean_compat(text) -> Column:
    """The original cleaner's steps, as its code intended (no case folding)."""
    c = _col(text)
    c = F.regexp_replace(c, COMPAT_URL, "")
    c = F.regexp_replace(c, COMPAT_SHORT_URL, "")
    c = F.btrim(c, F.lit(COMPAT_TRIM_CHARS))
    c = F.regexp_replace(c, COMPAT_RETWEET, "")
    c = F.regexp_replace(c, COMPAT_MENTION, "")
    c = F.regexp_replace(c, COMPAT_PUNCT_RUN, " ")
    c = F.regexp_replace(c, COMPAT_DIGIT, "")
    c = F.regexp_replace(c, COMPAT_HASHTAG, "")
    c = F.regexp_replace(c, COMPAT_WORD_MENTION, "")
    c = F.regexp_replace(c, "\n", "")
    return F.regexp_replace(c, COMPAT_EMOJI, "")


def lower_matches(text, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` (or one of its groups), each lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(pattern), group), lambda x: F.lower(x))


def letter_tokens(text) -> Column:
    """Lower-cased runs of letters: the terms used for scoring and statistics."""
    return lower_matches(text, LETTER_RUN)


def hashtags(text) -> Column:
    """Distinct lower-cased hashtags of a text, sorted; ``[]`` when none."""
    return F.array_sort(F.array_distinct(lower_matches(text, HASHTAG)))


def track_tokens(text) -> Column:
    """Lower-cased words and hashtags, as tracking rules compare them."""
    return lower_matches(text, TRACK_TOKEN)


def mentions(text) -> Column:
    """Lower-cased handles mentioned with ``@`` (not inside a word)."""
    return lower_matches(text, MENTION, 1)


def retweet_handle(text) -> Column:
    """The lower-cased handle of a leading ``RT @handle`` marker, else NULL."""
    h = F.regexp_extract(_col(text), r"^RT @([A-Za-z0-9_]+)", 1)
    return F.when(h != "", F.lower(h))


def link_hosts(text) -> Column:
    """Lower-cased host of every http(s) link, without a port."""
    return F.transform(lower_matches(text, LINK_HOST, 1),
                       lambda h: F.regexp_replace(h, r":[0-9]*$", ""))


def code_points(text) -> Column:
    """The text as an array of one-code-point strings."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def emoji_points(text) -> Column:
    """Emoji code points of a text, one element per occurrence."""
    return F.regexp_extract_all(_col(text), F.lit(EMOJI_POINT), 0)


def code_point(ch) -> Column:
    """Number of the first code point of a one-character string."""
    # ascii() returns the code point of the first character (not only ASCII).
    return F.ascii(_col(ch))


def split_spaces(text) -> Column:
    """Pieces between single U+0020 spaces, empty pieces kept."""
    return F.split(_col(text), " ", -1)


def split_ascii_ws(text) -> Column:
    """Pieces between single ASCII white-space characters, empty pieces kept."""
    return F.split(_col(text), ASCII_WS, -1)


def notebook_tokens(text) -> Column:
    """The notebook tokenizer: blank quotes, brackets, backslash and dots, then
    split on runs of Unicode white space, dropping empty pieces."""
    blanked = F.translate(_col(text), NOTEBOOK_BLANKED, " " * len(NOTEBOOK_BLANKED))
    return F.regexp_extract_all(blanked, F.lit(f"{NOT_WS}+"), 0)


def bears_hashtag(token) -> Column:
    """True when a token carries a hashtag with at least one ASCII letter."""
    return _col(token).rlike(NOTEBOOK_HASHTAG)


def is_hashtag_piece(piece) -> Column:
    """True for a piece that starts with ``#`` (the fan-out rule)."""
    return _col(piece).startswith("#")


def word_shingles(tokens, width: int = 3) -> Column:
    """Distinct runs of ``width`` consecutive tokens, joined by spaces."""
    t = _col(tokens)
    n = F.size(t) - (width - 1)
    m = F.greatest(n, F.lit(0))
    # The window is built by zipping shifted slices, so no lambda reads the
    # token array itself: ``tokens`` may be an unevaluated expression, and
    # reading it from inside a lambda would recompute it at every position.
    runs = F.transform(F.slice(t, 1, m), lambda x: F.array(x))
    for k in range(1, width):
        runs = F.zip_with(runs, F.slice(t, k + 1, m), lambda a, x: F.concat(a, F.array(x)))
    return F.when(n > 0, F.array_distinct(F.transform(runs, lambda a: F.array_join(a, " "))))
