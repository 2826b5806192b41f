"""Text cleaning, tokenization and stop-word removal as Spark SQL expressions.

Cleaning keeps a-z, A-Z, the Arabic letters U+0623-U+064A and two emoji (U+1F60A and
U+1F603); every other character becomes one space, then the text is lower-cased.
Tokens come from splitting at every single space after dropping trailing spaces, so
leading and repeated spaces give empty tokens. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning (Java and RE2 syntax alike).
KEPT_CHARACTERS = r"a-zA-Z\x{0623}-\x{064A}\x{1F60A}\x{1F603}"
# A space would only be replaced by itself; without it, most texts have few matches.
CLEANING_PATTERN = f"[^{KEPT_CHARACTERS} ]"
LETTER_BREAK_PATTERN = r"[^a-zA-Z\x{0623}-\x{064A}]+"
ARABIC_LETTER_PATTERN = r"[\x{0623}-\x{064A}]"

# Spark's default English stop-word list (pyspark.ml.feature.StopWordsRemover,
# loadDefaultStopWords("english")), 181 words in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't "
    "didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column) -> Column:
    """Replace each character outside the kept set with one space, then lower-case."""
    return F.lower(F.regexp_replace(_col(text), CLEANING_PATTERN, " "))


def tokenize(cleaned: str | Column, keep_empty: bool = True) -> Column:
    """Split at every single space after dropping trailing spaces.

    Text of only spaces gives no tokens. With ``keep_empty=False`` the empty tokens that
    leading or repeated spaces produce are dropped as well.
    """

    def split(trimmed: Column) -> Column:
        return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))

    # As the argument of a function the text is cleaned once, not for the condition and again for its words.
    words = F.transform(F.array(F.rtrim(_col(cleaned))), split)[0]
    if not keep_empty:
        words = F.filter(words, lambda w: w != "")
    return words


def letter_words(*texts: str | Column) -> Column:
    """The longest runs of Latin (a-z) and Arabic letters in the texts, in order, with A-Z lower-cased."""
    return F.array_remove(F.split(F.lower(F.regexp_replace(F.concat_ws(" ", *texts), LETTER_BREAK_PATTERN, " ")), " "), "")


def remove_stop_words(words: str | Column, stop_words: list[str] | None = None) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stop = ENGLISH_STOP_WORDS if stop_words is None else list(stop_words)
    if not stop:
        return _col(words)
    return F.filter(_col(words), lambda w: ~w.isin(*stop))


def has_arabic_letter(word: str | Column) -> Column:
    return _col(word).rlike(ARABIC_LETTER_PATTERN)


def sql_string_list(values: list[str]) -> str:
    """Values as a SQL list literal, for oracle SQL that embeds a word list."""
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"
