"""Tokenising text inside the JVM: regular-expression word runs, lower-cased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.cleaning import col_

# A token: a maximal run of Unicode letters, with single hyphens allowed between letters.
TOKEN_PATTERN = r"\p{L}+(?:-\p{L}+)*"

# The Snowball English stop-word list.
SNOWBALL_ENGLISH_STOPWORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is
are was were be been being have has had having do does did doing would should could ought i'm you're
he's she's it's we're they're i've you've we've they've i'd you'd he'd she'd we'd they'd i'll you'll
he'll she'll we'll they'll isn't aren't wasn't weren't hasn't haven't hadn't doesn't don't didn't won't
wouldn't shan't shouldn't can't cannot couldn't mustn't let's that's who's what's here's there's when's
where's why's how's a an the and but if or because as until while of at by for with about against
between into through during before after above below to from up down in out on off over under again
further then once here there when where why how all any both each few more most other some such no nor
not only own same so than too very
""".split()


def tokens(text: str | Column) -> Column:
    """Array of lower-cased tokens (letter runs with inner hyphens) of a text column.
    Digits, punctuation, byte-order marks and line breaks separate tokens."""
    found = F.regexp_extract_all(col_(text), F.lit(TOKEN_PATTERN), 0)
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda t: F.lower(t))


def count_in(tokens_col: Column, words: list[str]) -> Column:
    """Number of tokens equal to one of ``words`` (whole-token matches), without a shuffle."""
    lit_words = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(tokens_col, lambda t: F.array_contains(lit_words, t))).cast("long")
