"""Text helpers: the comparable normal form of a name, word tokens, and the
sentiment, emotion and theme lexicons shared by the feedback and sentiment jobs.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normal_name(value):
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    ascii_only = "".join(ch for ch in decomposed if ord(ch) < 128 and not unicodedata.combining(ch))
    spaced = "".join(ch if ch.isalnum() else " " for ch in ascii_only.lower())
    return " ".join(sorted(t for t in spaced.split(" ") if t))


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Decompose Unicode, drop marks and other non-ASCII, lower-case, turn every
    non-alphanumeric character into a space, sort the tokens, join with one space.
    Case, accents, punctuation, spacing and word order then no longer matter."""
    return names.map(_normal_name)


def word_tokens(text: Column) -> Column:
    """Maximal runs of letters a-z in the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("([a-z]+)"), 1)


# Sentiment lexicon: word weights (+1 positive, -1 negative).
POSITIVE_WORDS = "good great excellent helpful happy love quick easy friendly smooth fast resolved".split()
NEGATIVE_WORDS = ("bad terrible awful slow angry hate broken rude frustrated fraud scam confusing "
                  "worst useless disappointed").split()
# A weighted word right after one of these has its weight flipped.
NEGATORS = ["not", "no", "never"]

# Emotions and the words that signal them.
EMOTIONS = {
    "JOY": "happy love great excellent".split(),
    "ANGER": "angry hate rude worst".split(),
    "FRUSTRATION": "frustrated slow broken useless confusing".split(),
    "FEAR": "fraud scam".split(),
    "SADNESS": "disappointed awful bad terrible".split(),
}

# Feedback themes and their keywords; a text mentions a theme if any keyword is a token.
THEMES = {
    "FEES": "fee charge".split(),
    "SPEED": "slow wait fast quick".split(),
    "STAFF": "agent team rude friendly helpful".split(),
    "DIGITAL": "app mobile online login password".split(),
    "CARDS": "card limit".split(),
    "LENDING": "loan mortgage interest rate".split(),
}

POSITIVE_CUT, NEGATIVE_CUT = 0.05, -0.05


def _weight(word: Column) -> Column:
    return (F.when(word.isin(*POSITIVE_WORDS), F.lit(1.0))
            .when(word.isin(*NEGATIVE_WORDS), F.lit(-1.0)))


def sentiment_score(tokens: Column) -> Column:
    """Mean weight of the weighted tokens (flipped after a negator); 0 without any."""
    pairs = F.zip_with(tokens, F.concat(F.array(F.lit("")), tokens),
                       lambda word, prev: F.when(prev.isin(*NEGATORS), -_weight(word)).otherwise(_weight(word)))
    weights = F.filter(pairs, lambda w: w.isNotNull())
    total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
    return F.when(F.size(weights) > 0, total / F.size(weights)).otherwise(F.lit(0.0))


def sentiment_category(score: Column) -> Column:
    return (F.when(score >= POSITIVE_CUT, "POSITIVE").when(score <= NEGATIVE_CUT, "NEGATIVE")
            .otherwise("NEUTRAL"))


def labels_present(tokens: Column, vocabulary: dict[str, list[str]]) -> Column:
    """Sorted labels of ``vocabulary`` with at least one word among the tokens."""
    found = F.array(*[F.when(F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words])), F.lit(label))
                      for label, words in sorted(vocabulary.items())])
    return F.array_sort(F.array_compact(found))


# ---------------------------------------------------------------- the same rules in DuckDB SQL

def _sql_words(words) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


def sql_labels(vocabulary: dict[str, list[str]], tokens: str = "tokens") -> str:
    """SQL for the sorted labels of ``vocabulary`` present among ``tokens``."""
    cases = ", ".join(f"CASE WHEN list_has_any({tokens}, {_sql_words(words)}) THEN '{label}' END"
                      for label, words in sorted(vocabulary.items()))
    return f"list_sort(list_filter([{cases}], lambda x: x IS NOT NULL))"


# SQL for the list of weights of the weighted tokens in ``tokens``, flipped after a negator.
SQL_WEIGHTS = f"""list_filter(list_transform(tokens, lambda t, i:
      (CASE WHEN list_contains({_sql_words(POSITIVE_WORDS)}, t) THEN 1.0
            WHEN list_contains({_sql_words(NEGATIVE_WORDS)}, t) THEN -1.0 END)
      * (CASE WHEN i > 1 AND list_contains({_sql_words(NEGATORS)}, tokens[i - 1]) THEN -1.0 ELSE 1.0 END)),
    lambda x: x IS NOT NULL)"""
