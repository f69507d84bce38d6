"""Review text as the keyword classifier sees it.

All functions return Column expressions, so tokenising and flagging run inside
Spark's generated code with no Python in the hot path.

Tokens follow Spark ML's ``Tokenizer``: the text is lower-cased and split at
every whitespace character of Java's ``\\s`` class (space, tab, LF, CR, FF and
vertical tab). A leading or doubled separator yields an empty token; trailing
empty tokens are dropped, so blank text has no tokens while empty text has one
empty token. Punctuation stays attached to words. A NULL text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s class, spelled out so the rule is explicit in every engine.
SEPARATORS = "[ \\t\\n\\x0B\\f\\r]"


# Spark ML's default English stop-word list (StopWordsRemover, "english"), in its own order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these
those am is are was were be been being have has had having do does did doing a an the and but if or
because as until while of at by for with about against between into through during before after
above below to from up down in out on off over under again further then once here there when where
why how all any both each few more most other some such no nor not only own same so than too very s
t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's
would
""".split())


def english_stop_words() -> tuple[str, ...]:
    """The 181 default English stop words of Spark ML."""
    return ENGLISH_STOP_WORDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case and split ``text`` into an array of tokens."""
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, SEPARATORS + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATORS))
    )


def remove_stop_words(tokens: Column | str, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words, ignoring case, keeping order, repeats and empty tokens."""
    words = [w.lower() for w in (stop_words if stop_words is not None else english_stop_words())]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def normalize_keyword(keyword: str) -> str:
    """Lower-case a classifier keyword; an empty keyword is an error."""
    if keyword is None or keyword == "":
        raise ValueError("keyword must be a non-empty string")
    return keyword.lower()


def keyword_flag(text: Column | str, keyword: str = "good",
                 stop_words: tuple[str, ...] | None = None) -> Column:
    """True when some token of ``text`` equals ``keyword``; NULL for NULL text.

    A keyword that is itself a stop word is removed with the stop words before
    the test, so it can never match. Checking that once here lets the flag test
    the raw tokens directly instead of filtering every array.
    """
    kw = normalize_keyword(keyword)
    words = stop_words if stop_words is not None else english_stop_words()
    tokens = tokenize(text)
    if kw in {w.lower() for w in words}:
        return F.when(tokens.isNotNull(), F.lit(False))
    return F.array_contains(tokens, kw)
