"""Jobs that number rows or depend on row order produce the same results after shuffle files are lost."""

import pytest

from tests.support import assert_matches_reference, losing_shuffle_files
from tillflow.commands import COMMANDS

ORDER_DEPENDENT = (
    "publish_transactions",
    "register_customers",
    "reissue_reused_view_ids",
    "backfill_transaction_prices",
    "view_attribution",
    "product_abc_classes",
    "stream_sessions",
)


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_results_match_reference_after_shuffle_file_loss(
    spark, as_if_large, awkward_shop, name
):
    with losing_shuffle_files(spark):
        assert assert_matches_reference(
            COMMANDS[name](spark, awkward_shop), COMMANDS[name], awkward_shop
        )
