"""Text expressions: keyword matching, tokenising and hashtag extraction.

All of them are built-in Spark expressions (regular expressions run in the
JVM inside whole-stage code generation); no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a word: letters, combining marks, digits and the
# underscore. A keyword matches only where neither neighbour is one of them.
WORD_CHARS = r"\p{L}\p{M}\p{N}_"

# A hashtag: '#' not preceded by a word character or '&', then the longest
# run of word characters, which must contain a letter. 'a#b', '#2024' and
# '&#x27;' therefore give no tag.
HASHTAG_PATTERN = (
    r"(?<![\p{L}\p{M}\p{N}_&])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)"
)

# Searchable words of a stored value: maximal runs of letters, marks, digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_WORD_ONLY = re.compile(r"^[\w]+$", re.UNICODE)


def parse_keywords(keywords: str | Iterable[str] | None) -> list[str]:
    """Split a keyword list as a person types it: runs of spaces separate
    keywords, case is ignored, blanks are dropped, repeats kept once."""
    if keywords is None:
        return []
    if isinstance(keywords, str):
        keywords = [keywords]
    return list(dict.fromkeys(word.lower() for item in keywords for word in (item or "").split(" ") if word))


def _quote(keyword: str) -> str:
    return r"\Q" + keyword.replace(r"\E", r"\E\\E\Q") + r"\E"


def _any_of(words: list[str]) -> str:
    """A pattern for any of the different words. Words share the pattern of
    what they begin with, so a text is compared with few of a long list."""
    shared = commonprefix(words)
    rest = sorted(w[len(shared):] for w in words)
    parts = [_any_of(list(group)) for first, group in groupby(rest, key=lambda w: w[:1]) if first]
    start = _quote(shared) if shared else ""
    return start + (f"(?:{'|'.join(parts)}){'' if rest[0] else '?'}" if parts else "")


def keyword_regex(keywords: Iterable[str]) -> str:
    """One pattern that finds any of the keywords as a whole term."""
    words = parse_keywords(keywords)
    if not words:
        raise ValueError("at least one keyword is needed")
    return rf"(?<![{WORD_CHARS}])({_any_of(words)})(?![{WORD_CHARS}])"


#: Up to this many keywords, texts are first searched for each as a substring.
FEW_KEYWORDS = 20


def mentions(text: Column, keywords: str | Iterable[str]) -> Column:
    """True when the lower-cased text holds any keyword as a whole term.

    Null text never matches. For a few keywords, a cheap substring test runs
    first so that the regular expression only sees texts that can match. The
    expression stays small however many keywords there are.
    """
    words = parse_keywords(keywords)
    if not words:
        return F.lit(False)
    lowered = F.lower(text)
    found = lowered.rlike(keyword_regex(words))
    if len(words) <= FEW_KEYWORDS:
        found = reduce(or_, (F.instr(lowered, w) > 0 for w in words)) & found
    return F.coalesce(found, F.lit(False))


def match_keys(text: Column) -> Column:
    """The different words and other characters of the lower-cased text: what
    a text and a keyword it mentions have in common (see :func:`match_key`)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARS}]+|[^{WORD_CHARS}\\s]"), 0))


def match_key(keyword: Column) -> Column:
    """The first word of a lower-cased keyword, or its first character if it
    has none. No word character stands next to a mentioned keyword, so this
    is a whole word of the text."""
    word = F.regexp_extract(keyword, f"[{WORD_CHARS}]+", 0)
    return F.when(word != "", word).otherwise(F.substring(keyword, 1, 1))


def mentions_keyword(text: Column, keyword: Column) -> Column:
    """Whether a text that shares the keyword's match key mentions it. Only
    keywords with other characters than those of a word need a look at the text."""
    quoted = F.concat(F.lit(f"(?<![{WORD_CHARS}])\\Q"), keyword, F.lit(f"\\E(?![{WORD_CHARS}])"))
    return keyword.rlike(f"^[{WORD_CHARS}]+$") | F.regexp_like(F.lower(text), quoted)


def matched_keywords(text: Column, keywords: str | Iterable[str]) -> Column:
    """The distinct keywords that the text mentions, as an array.

    Keywords made only of word characters are found in one regular
    expression pass (their matches can never overlap); any other keyword
    gets a test of its own.
    """
    words = parse_keywords(keywords)
    lowered = F.lower(text)
    plain = [w for w in words if _WORD_ONLY.match(w) and "\u0000" not in w]
    other = [w for w in words if w not in plain]
    parts = []
    if plain:
        parts.append(F.regexp_extract_all(lowered, F.lit(keyword_regex(plain)), 1))
    for w in other:
        parts.append(F.when(lowered.rlike(keyword_regex([w])), F.array(F.lit(w)))
                     .otherwise(F.array().cast("array<string>")))
    if not parts:
        return F.array().cast("array<string>")
    found = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def split_tokens(value: Column) -> Column:
    """Split on each single space the way the trending job does.

    Inner and leading empty pieces are tokens (the tag ''), trailing empty
    pieces are dropped, a value of spaces only gives no token, the empty
    value gives one empty token and null gives null (no rows once exploded).
    """
    trimmed = F.rtrim(value)
    return (F.when((value != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def normalize_tag(tag: Column) -> Column:
    """Upper-case by full Unicode rules ('ß' becomes 'SS'); nothing else."""
    return F.upper(tag)


def extract_hashtags(text: Column) -> Column:
    """Hashtags written in the text, in text order, without '#'."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)


def terms(value: Column) -> Column:
    """Lower-cased words of a value, as a search index would split it."""
    return F.regexp_extract_all(F.lower(value), F.lit(TERM_PATTERN), 0)
