"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions import ColumnOrName

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of cased letters: "zor's 4k-BOX" becomes "Zor'S 4K-Box".

    `initcap` alone only treats spaces as word boundaries.
    """
    tokens = F.regexp_extract_all(text, F.lit(f"(?s){_CASED}+|."), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def distinct_words(text: ColumnOrName) -> Column:
    """Tokenize on non-letter characters and return an array of distinct lowercase words."""
    words = F.split(F.lower(F.regexp_replace(text, r"\P{L}+", " ")), " ")
    return F.array_remove(F.array_distinct(words), "")


def normalize_join_key(text: ColumnOrName) -> Column:
    """Trim and lowercase a join key. Empty keys become null so that they never match."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
