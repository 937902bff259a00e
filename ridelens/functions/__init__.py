"""Column expressions: calendar parts, ages, tokens, rating labels."""

from ridelens.functions.calendar import age_years, as_of_date, calendar_parts, daypart
from ridelens.functions.ratings import (
    high_rating_label,
    is_cancelled,
    is_completed,
    normalized_make,
    presence_flag,
    valid_rating,
)
from ridelens.functions.stopwords import ENGLISH_STOP_WORDS
from ridelens.functions.text import TOKEN_PATTERN, char_length, remove_stop_words, tokenize

__all__ = [
    "ENGLISH_STOP_WORDS",
    "TOKEN_PATTERN",
    "age_years",
    "as_of_date",
    "calendar_parts",
    "char_length",
    "daypart",
    "high_rating_label",
    "is_cancelled",
    "is_completed",
    "normalized_make",
    "presence_flag",
    "remove_stop_words",
    "tokenize",
    "valid_rating",
]
