"""Column expressions for tokens, cleaning, retweet marks and wiki links.

Everything here is a built-in Spark expression (regular expressions and
higher-order array functions), so it runs inside whole-stage code generation
with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscores, or any
# other single character that is not white space.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"

# Characters that disqualify a cleaned review token, as listed by the review
# term-weighting job: . , / # ! ? $ % ^ & * ; : { } = - — _ ` ´ ’ ~ ( ) '
# plus any white space or digit.
CLEAN_DROP_PATTERN = r"(?U)[.,/#!?$%^&*;:{}=\-—_`´’~()'\s\d]"

# Social-media noise removed from post texts before tokenizing: a handle
# ('@' and the word characters after it) or a link ('http' up to white space).
SOCIAL_NOISE_PATTERN = r"(?U)@[\p{L}\p{N}_]*|http\S*"

# Whole tokens dropped from posts before lower-casing.
SOCIAL_DROP_TOKENS = ["RT", "amp"]

# A retweet mark: 'RT', then one or more units of a non-word character, '@'
# and a handle; the mark names the handle of its last unit.
RETWEET_PATTERN = r"RT(?:[^\p{L}\p{N}_]@([\p{L}\p{N}_]+))+"

# A wiki link: the shortest text between '[[' and the next ']]' on one line.
WIKI_LINK_PATTERN = r"(?d)\[\[(.*?)\]\]"

# Characters allowed in a piped link's target or label run.
WIKI_PIPE_RUN = r"[A-Za-z0-9\s_()\-,.]"


def tokenize(text: Column) -> Column:
    """Tokens of a text in order, case kept; an empty array for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def drop_noise_tokens(tokens: Column) -> Column:
    """Lower-case tokens and drop those holding punctuation, blanks or digits."""
    lowered = F.transform(tokens, lambda t: F.lower(t))
    return F.filter(lowered, lambda t: ~t.rlike(CLEAN_DROP_PATTERN))


def strip_social_noise(text: Column) -> Column:
    """Remove handles and links from a post text."""
    return F.regexp_replace(text, SOCIAL_NOISE_PATTERN, "")


def social_tokens(text: Column) -> Column:
    """Tokens of a post after removing handles, links and the RT / amp tokens."""
    toks = tokenize(strip_social_noise(text))
    drop = F.array(*[F.lit(w) for w in SOCIAL_DROP_TOKENS])
    return F.filter(toks, lambda t: ~F.array_contains(drop, t))


def retweeted_handles(text: Column) -> Column:
    """Handles named by the retweet marks of a text, left to right."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(RETWEET_PATTERN), 1), F.array().cast("array<string>"))


def wiki_links(text: Column) -> Column:
    """Raw link texts of a wikitext."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WIKI_LINK_PATTERN), 1), F.array().cast("array<string>"))


def wiki_link_candidates(link: Column) -> Column:
    """Page names a link may point to, spaces turned into underscores.

    A piped link offers both the run before its first '|' and the run after
    it; any other link offers its whole text.
    """
    pos = F.instr(link, "|")
    before = F.substring(link, F.lit(1), pos - 1)
    after = F.substring(link, pos + 1, F.length(link))
    left = F.regexp_extract(before, WIKI_PIPE_RUN + "+$", 0)
    right = F.regexp_extract(after, "^" + WIKI_PIPE_RUN + "+", 0)
    cands = F.when(pos > 0, F.array(left, right)).otherwise(F.array(link))
    return F.transform(cands, lambda c: F.replace(c, F.lit(" "), F.lit("_")))
