"""Text column functions: lines, space tokens, hashtags, word tokens, cleaning and term matching.

Each function maps Columns to a Column with built-in Spark expressions, so the
work stays inside whole-stage code generation on the executors.  Patterns are
written for Java regular expressions; ``WS`` spells out white space because the
Java ``\\s`` class is ASCII-only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a character-class body: ASCII controls \t..\r, the separators
# \x1c..\x1f, NEL and every Unicode space, line or paragraph separator.
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# A line ends at every maximal run of carriage returns and line feeds.
LINE_BREAKS = r"[\r\n]+"

# A hashtag is a space/line delimited token that contains '#' anywhere.  The
# match may only start where a token starts, and the part before the first '#'
# cannot contain '#', so each token is scanned once (no backtracking).
HASHTAG_TOKEN = r"(?<![^ \r\n])[^ \r\n#]*#[^ \r\n]*"

# Relay prefixes: on each line, everything up to and including the last '%#%'
# separator, found left to right without overlaps (as a split would).
RELAY_PREFIX = r"(?:^|(?<=[\r\n]))(?:[^\r\n]*?%#%)*"

# Clitics split from the word before them when no letter or digit follows.
CLITIC = r"(n't|'(?:s|m|d|ll|re|ve))(?=[^\p{L}\p{N}]|$)"

# Word tokens, tried left to right: a '//' URL tail, a word with inner - . / '
# joins and an optional leading apostrophe, an ellipsis, any other visible char.
TOKEN = (r"//[^" + WS + r"]*"
         r"|'?[\p{L}\p{N}_]+(?:[-./'][\p{L}\p{N}_]+)*"
         r"|\.\.\."
         r"|[^" + WS + r"]")

# A run of letters, digits and '_', which terms may not cut into.
WORD_RUN = r"[\p{L}\p{N}_]+"

# URLs removed before topic counting: scheme, '://', everything up to white space.
URL = r"[0-9A-Za-z][\p{L}\p{N}_]*://[^" + WS + r"]+"

# Punctuation tokens the live word counter drops; whole tokens, not characters.
PUNCTUATION = ["/", "//", "^", "-", "+", "<", ">", "{", "}", "*", ",", ".", ":", ";", "?",
               "(", ")", "[", "]", "&", "!", "@", "|", "#", "$", "%", '"', '""', "'", "''",
               "`", "``"]

# URL pieces the live word counter drops (tokens containing '//' go too).
URL_WORDS = ["http", "https"]

# Noise terms the live word counter removes after counting.
NOISE_TERMS = [" ", "rt", "'", "n't"]

# A word the dashboard may show contains three ASCII letters or digits in a row;
# a hashtag must start with '#' and three of them.
DISPLAYABLE_WORD = r"[a-zA-Z0-9]{3,}"
DISPLAYABLE_TAG = r"^#[a-zA-Z0-9]{3,}"

_REGEX_SPECIAL = set("\\.^$|?*+()[]{}#-/&~ \"'<>=!:,@%`")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lines(text) -> Column:
    """Array of lines; a leading or trailing break gives an empty line, empty text one empty line."""
    return F.split(_col(text), LINE_BREAKS, -1)


def space_tokens(line) -> Column:
    """Split a line at every single U+0020; empty tokens are kept."""
    return F.split(_col(line), " ", -1)


def hashtags(text) -> Column:
    """Every hashtag token of a text in order, exactly as written (null text gives null)."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_TOKEN), 0)


def is_hashtag(token) -> Column:
    return _col(token).contains("#")


def line_payload(line) -> Column:
    """The part of one line after its last '%#%' separator."""
    return F.split_part(_col(line), F.lit("%#%"), F.lit(-1))


def strip_relay_prefixes(text) -> Column:
    """Apply ``line_payload`` to every line of a text at once, keeping the line breaks."""
    return F.regexp_replace(_col(text), RELAY_PREFIX, "")


def word_tokens(text) -> Column:
    """Lower-case word and punctuation tokens of a post's payload lines."""
    payload = F.lower(strip_relay_prefixes(text))
    spaced = F.regexp_replace(payload, CLITIC, " $1 ")
    return F.regexp_extract_all(spaced, F.lit(TOKEN), 0)


def is_url_piece(token) -> Column:
    t = _col(token)
    return t.isin(URL_WORDS) | t.contains("//")


def is_punctuation(token) -> Column:
    return _col(token).isin(PUNCTUATION)


def is_content_word(token, stop_words: list[str]) -> Column:
    """True for tokens the live word counter keeps."""
    t = _col(token)
    excluded = sorted(set(stop_words) | set(PUNCTUATION) | set(URL_WORDS) | set(NOISE_TERMS) | {""})
    return ~t.isin(excluded) & ~t.contains("//")


def content_words(text, stop_words: list[str]) -> Column:
    """The tokens of ``word_tokens`` that the live word counter counts, order and repeats kept."""
    return F.filter(word_tokens(text), lambda t: is_content_word(t, stop_words))


def clean_text(text) -> Column:
    """Remove URLs and every character but ASCII letters, digits and single spaces."""
    no_url = F.regexp_replace(_col(text), URL, "")
    ascii_only = F.regexp_replace(no_url, r"[^0-9A-Za-z \t]", "")
    return F.trim(F.regexp_replace(ascii_only, r"[ \t]+", " "))


def simple_words(clean) -> Column:
    """Lower-case words of cleaned text; cleaned text has single spaces, so only '' needs dropping."""
    return F.filter(F.split(F.lower(_col(clean)), " ", -1), lambda w: w != "")


def escape_regex(term: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in term)


def term_pattern(term: str) -> str:
    """Whole-term pattern for a lower-cased text: not touching a letter, digit or '_'. The term '#' may touch anything."""
    if term == "#":
        return "#"
    return r"(^|[^\p{L}\p{N}_])" + escape_regex(term.lower()) + r"($|[^\p{L}\p{N}_])"


def term_key(term: str) -> str:
    """The first run of letters, digits and '_' in a term, lower-cased; the whole term if it has none.

    A term matches only where its runs stand alone, so a text without the key
    cannot match.
    """
    runs = re.findall(r"\w+", term.lower())
    return runs[0] if runs else term.lower()


def term_keys_in(text, keys: list[str]) -> Column:
    """Those of the keys that the text holds, found in one pass over it however many there are."""
    t = F.lower(_col(text))
    wordless = [k for k in keys if not re.search(r"\w", k)]
    found = F.filter(F.array_distinct(F.regexp_extract_all(t, F.lit(WORD_RUN), 0)), lambda run: run.isin(keys))
    return F.concat(found, F.array_compact(F.array(*[F.when(t.contains(k), F.lit(k)) for k in wordless]).cast("array<string>")))


def matches_term(text, term: str) -> Column:
    """Case-insensitive whole-term match; the term '#' matches any text containing '#'."""
    t = _col(text)
    if term == "#":
        return t.contains("#")  # needs no lower-casing
    return F.lower(t).rlike(term_pattern(term))


def matches_any_term(text, terms: list[str]) -> Column:
    """True when the text matches at least one of the terms (false for an empty list)."""
    conds = [matches_term(text, term) for term in terms]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def matches_any_term_or_null(text, terms: list[str]) -> Column:
    """Like ``matches_any_term`` but null for null text (for pre-filters that keep unknowns)."""
    conds = [matches_term(text, term) for term in terms]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def mentions(text) -> Column:
    """Lower-cased handles mentioned as '@' plus ASCII letters, digits and '_'."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"@([A-Za-z0-9_]+)"), 1), lambda h: F.lower(h))
