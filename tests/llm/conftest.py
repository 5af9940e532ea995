import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_shop) -> str:
    return sample_shop


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write an edge-case corpus with nulls in every nullable column, empty and very long texts, and ties."""
    license_text = "UNDER the MIT\nlicense; cc-by-nc, CC BY NC-SA. Apache License, Version 2.0 écc by nc"
    texts = [
        *EDGE_CASE_TEXTS,
        license_text,
        *(generate_text(seed) for seed in range(12)),
    ]
    sources = (None, "", "b", "B", "é")
    languages = ("aa", None, "bb")
    label_values = (1, 0, None, 1)
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (n - 3, text, languages[n % 3], sources[n % 5], None)
            for n, text in enumerate(texts)
        ],
        labels=[(n, label_values[n % 4], label_values[n % 3]) for n in range(40)],
        benchmark=[(1, generate_text(11, 20)), (2, None), (3, ""), (None, "one")],
        pages=[
            (n, (None, "", "http://example.org/a b\r\nX: y")[n % 3], text)
            for n, text in enumerate(texts)
        ],
    )


@pytest.fixture(params=["sample_corpus", "odd_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
