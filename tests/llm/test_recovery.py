"""Test that operators that shuffle produce the same results after losing shuffle files mid-job."""

import pytest

import corpus_pipeline
from tests.support import assert_rows, losing_shuffle_files
from tillflow.llm import reports

SHUFFLE_REPORTS = (
    reports.toxicity_scores,
    reports.near_duplicate_classes,
    reports.document_likelihoods,
    reports.archived_pages,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("job", SHUFFLE_REPORTS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, as_if_large, sample_corpus, job
):
    expected = job(spark, sample_corpus).collect()
    with losing_shuffle_files(spark):
        assert_rows(job(spark, sample_corpus), expected)
