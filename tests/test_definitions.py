"""Tests that each command matches its reference SQL, where one exists."""

import pytest

from tests.support import assert_matches_reference, is_defined
from tillflow.commands import COMMANDS, JOBS, REPORTS


def name_of(command) -> str:
    return command.__name__


@pytest.mark.parametrize(
    "command", list(filter(is_defined, COMMANDS.values())), ids=name_of
)
def test_matches_reference_on_sample_data(spark, sample_shop, command):
    assert (
        assert_matches_reference(command(spark, sample_shop), command, sample_shop) > 0
    )


@pytest.mark.parametrize(
    "command", list(filter(is_defined, REPORTS + JOBS)), ids=name_of
)
def test_matches_reference_on_edge_cases_with_large_data_plans(
    spark, as_if_large, awkward_shop, command
):
    assert (
        assert_matches_reference(command(spark, awkward_shop), command, awkward_shop)
        > 0
    )


@pytest.mark.parametrize("command", COMMANDS.values(), ids=name_of)
def test_handles_empty_tables(spark, empty_shop, command):
    result = command(spark, empty_shop)
    if is_defined(command):
        assert_matches_reference(result, command, empty_shop)
    elif command.__name__ != "stream_progress_report":
        assert result.collect() == []
