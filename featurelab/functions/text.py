"""Text expressions: whitespace tokenisation and stop words.

All of these are built-in Column expressions, so tokenising a corpus runs in
the JVM next to the scan, one document per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six single white-space characters a token boundary is made of:
# space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Spark's default English stop-word list (StopWordsRemover, "english"), 181 words.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
]


def tokenize(text: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Empty tokens from leading or repeated separators stay, trailing empty
    tokens are dropped, ``''`` gives ``['']`` and NULL gives ``[]`` -- the
    behaviour of a Java ``split`` on ``\\s``.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, WHITESPACE_CLASS + r"+\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), empty)
        .when((stripped == F.lit("")) & (text != F.lit("")), empty)
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )
