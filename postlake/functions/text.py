"""Text expressions on post text: cleaning, hashtags, mentions, links, tokens.

All of them are built-in regular-expression functions, so they stay inside
whole-stage code generation.  Java regular expressions treat ``\\w`` and
``\\s`` as ASCII classes, which is the behaviour the as-written rules need.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word characters: letters, marks, digits and underscore.
WORD_RUN = r"[\p{L}\p{M}\p{N}_]+"
# A hashtag in the corrected sense: '#' and a run of Unicode word characters.
HASHTAG = r"#([\p{L}\p{M}\p{N}_]+)"
# The as-written hashtag: '#' and a run of ASCII word characters.
FIRST_HASHTAG = r"#(\w+)"
# A link as the cleaning rules see it: 'http' and the rest of the word.
LINK = r"http\S+"
# A mention as the corrected rules see it: '@' not glued to a preceding word.
MENTION = r"(?<![\p{L}\p{N}_])@(\w+)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_hashtag(text) -> Column:
    """First '#word' (ASCII word characters), without '#', case kept.

    '' when the text has none, NULL for NULL text.  URL fragments count.
    """
    return F.regexp_extract(_c(text), FIRST_HASHTAG, 1)


def strip_urls(text) -> Column:
    """Delete every 'http' together with the non-whitespace run after it."""
    return F.regexp_replace(_c(text), LINK, "")


def strip_mentions(text, corrected: bool = False) -> Column:
    """Delete '@name' runs.

    As written this also cuts into e-mail addresses ('a@b.com' -> 'a.com');
    the corrected form keeps an '@' that directly follows a word character.
    """
    pattern = MENTION if corrected else r"@\w+"
    return F.regexp_replace(_c(text), pattern, "")


def collapse_whitespace(text) -> Column:
    """Turn every run of whitespace into one space (no trimming)."""
    return F.regexp_replace(_c(text), r"\s+", " ")


def clean_text(text, corrected: bool = False) -> Column:
    """Links removed, then mentions, then whitespace collapsed.

    The corrected form spares e-mail addresses and trims the edges.
    """
    out = collapse_whitespace(strip_mentions(strip_urls(text), corrected))
    return F.trim(out) if corrected else out


def hashtags(text) -> Column:
    """Distinct lower-cased hashtags in order of first appearance.

    Links are removed first so URL '#fragments' do not count.  NULL text
    gives NULL, text without tags an empty array.
    """
    return F.array_distinct(
        F.regexp_extract_all(F.lower(strip_urls(text)), F.lit(HASHTAG), 1))


def word_tokens(text) -> Column:
    """Lower-cased maximal runs of Unicode letters, marks, digits, '_'."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD_RUN), 0)


def mentions(text) -> Column:
    """Distinct lower-cased handles mentioned in the text (no e-mails)."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(_c(text), F.lit(MENTION), 1), F.lower))


def link_hosts(text) -> Column:
    """Distinct lower-cased hosts of the http(s) links in the text.

    A link is 'http://' or 'https://' in any case followed by non-whitespace;
    the host ends at the first '/', '?', '#', ':' or the end of the link.
    The whole link is consumed so a URL inside a query string is not a link.
    """
    found = F.regexp_extract_all(
        _c(text), F.lit(r"(?i)https?://([^\s/?#:]*)\S*"), 1)
    return F.array_distinct(F.filter(F.transform(found, F.lower),
                                     lambda h: h != ""))


def has_letter(text) -> Column:
    """True when the text holds at least one Unicode letter."""
    return F.coalesce(_c(text).rlike(r"\p{L}"), F.lit(False))
