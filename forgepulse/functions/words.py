"""Word counting and tokenisation for commit messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    btrim,
    concat_ws,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
)

from forgepulse.functions.columns import ColumnOrName, as_column

# Trimmed from both ends of a message: Unicode White_Space and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def mean_word_count(messages: ColumnOrName) -> Column:
    """Return the mean words per message: 0.0 for an empty array, null if it or any message is null.

    The word count is the number of spaces in the trimmed message plus one. An empty message
    therefore counts as 1, a double space adds a word, and newlines and tabs are not delimiters.
    """

    def add_word_count(acc: Column, message: Column) -> Column:
        space_count = octet_length(message) - octet_length(replace(message, lit(" ")))
        return acc + space_count + 1

    trimmed = transform(messages, lambda message: btrim(message, lit(WHITE_SPACE)))
    total_words = aggregate(trimmed, lit(0).cast("long"), add_word_count)
    return total_words / greatest(array_size(messages), lit(1))


def extract_terms(messages: ColumnOrName) -> Column:
    """Tokenise an array of messages into lowercase sequences of Unicode letters; never null."""
    text = lower(concat_ws(" ", as_column(messages)))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)
