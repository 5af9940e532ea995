from datetime import date, datetime

from tests.support import frame
from tillflow.functions.text import distinct_words, title_case
from tillflow.functions.times import iso_time_text, utc_day, utc_week


def evaluate(spark, column_func, values, sql_type="string") -> list:
    df = frame(spark, enumerate(values), f"position int, value {sql_type}")
    return [
        result
        for _, result in sorted(df.select("position", column_func("value")).collect())
    ]


def test_title_case_matches_python_str_title(spark):
    texts = [
        "zor's 4k-BOX",
        "  чУУм  ÉÑ",
        "ßa straße",
        "ǆungla",
        "ΟΔΟΣ ΩΣ",
        "a中b🧺c",
        "x\ny",
        "ﬁn",
        "",
    ]
    assert evaluate(spark, title_case, [*texts, None]) == [
        *(text.title() for text in texts),
        None,
    ]


def test_distinct_words_extracts_alphabetic_tokens_from_full_text(spark):
    texts = ["Éva éva, it's 4k👍ЧУ", "", "12 !", "ko " * 5000 + "last"]
    assert evaluate(spark, distinct_words, texts) == [
        ["éva", "it", "s", "k", "чу"],
        [],
        [],
        ["ko", "last"],
    ]


def test_datetime_functions_use_utc_before_and_after_epoch(spark):
    times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 1),
        datetime(1969, 12, 31, 23, 59, 59, 990_000),
    ]
    assert evaluate(spark, utc_day, times, "timestamp") == [
        time.date() for time in times
    ]
    assert evaluate(spark, utc_week, times, "timestamp") == [
        date(2024, 3, 4),
        date(2024, 4, 1),
        date(1969, 12, 29),
    ]
    assert evaluate(spark, iso_time_text, times, "timestamp") == [
        time.isoformat() for time in times
    ]
