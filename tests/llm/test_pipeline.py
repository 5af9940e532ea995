"""Test end to end that the sharded output reflects every pipeline stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import generate_text, generate_words, write_corpus


def test_only_clean_documents_are_mixed_and_sharded(spark, tmp_path):
    item = generate_text("item", 30)
    clean = [generate_text(n, 100) for n in range(120)]
    low_quality = ["### ".join(generate_words(n, 90)).upper() for n in range(6)] + [
        "too short",
        None,
    ]
    duplicates_and_leaks = [
        clean[0],
        clean[1].lower(),
        clean[2] + " Ka lo.",
        f"{generate_text('leak', 70)} {item}",
    ]
    texts = clean + low_quality + duplicates_and_leaks
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(n, text, "aa", "abc"[n % 3], None) for n, text in enumerate(texts)],
        labels=[(n, int(n < 120), 0) for n in range(126)],
        benchmark=[(1, item)],
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()

    assert max(row.doc_id for row in rows) < len(clean)
    # Weights of 3, 1 and 2 give targets of 90, 30 and 60 documents, but the first source is capped at 80.
    assert Counter(row.source for row in rows) == {"a": 80, "b": 33, "c": 67}
    assert {row.doc_id for row in rows} >= {n for n in range(120) if n % 3 != 1}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(40))
