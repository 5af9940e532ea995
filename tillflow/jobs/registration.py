"""Register new customers and products: validate them, assign sequential ids and append them to the master data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.attributes import email_address, round_price, round_rating
from tillflow.functions.text import title_case
from tillflow.functions.times import DAY, parse_iso_date, time_bucket_start
from tillflow.functions.validation import first_failed_rule, all_not_null
from tillflow.jobs.ledger import IdLedger, get_max_ids
from tillflow.jobs.master_data import feed_validation_rules
from tillflow.scratch import resolve_output_folder
from tillflow.sinks.batches import BatchTable
from tillflow.sources.tables import CUSTOMERS, PRODUCT_FEED, PRODUCTS, SIGNUPS, Table

# Offset the ids of appended rows to avoid collisions with rows added to the source table later.
APPENDED_ROW_ID_START = 2**62


@dataclass(frozen=True)
class RegistrationSpec:
    """Defines how `requests`, unique by `key`, are loaded into a master `table` whose id column is `counter`.

    `check` selects the requests for new entities and sets `reason` on invalid ones. `to_rows` converts requests with
    assigned ids to table rows, and `known_from` returns a request's effective time, if any.
    """

    requests: Table
    key: str
    table: Table
    counter: str
    check: Callable[[DataFrame], DataFrame]
    to_rows: Callable[[DataFrame], DataFrame]
    known_from: Callable[[], Column]

    def ledger(self, spark: SparkSession, folder: str) -> IdLedger:
        return IdLedger(spark, folder, self.key, self.known_from())


def register_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each new signup the next customer id and an email address, and append it to the customer table.

    The address is derived from the name, so signups whose name contains no space are quarantined.
    """
    return _register(
        spark, CUSTOMER_REGISTRATION, data_dir, resolve_output_folder(spark, output_dir)
    )


def register_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each new product in the feed the next product id, normalize it and append it to the product table."""
    return _register(
        spark, PRODUCT_REGISTRATION, data_dir, resolve_output_folder(spark, output_dir)
    )


def sync_appendable_copy(
    spark: SparkSession, table: Table, key: str, data_dir: str, folder: str
) -> BatchTable:
    """Sync missing source rows to the table's copy in `folder`, and return the partition for newly registered rows."""
    path = table.copy_path(spark, data_dir, folder)
    BatchTable(spark, f"{path}/origin=existing").append_missing(
        table.read(spark, data_dir), key
    )
    return BatchTable(spark, f"{path}/origin=registered")


def _register(
    spark: SparkSession, spec: RegistrationSpec, data_dir: str, folder: str
) -> DataFrame:
    source = spec.table.read(spark, data_dir)
    registered = sync_appendable_copy(spark, spec.table, "doc_id", data_dir, folder)
    ledger = spec.ledger(spark, folder)
    max_ids = get_max_ids(source, spec.counter, "doc_id")
    max_ids["doc_id"] = max(max_ids["doc_id"], APPENDED_ROW_ID_START)
    ledger.record(
        ledger.unseen(spec.check(spec.requests.read(spark, data_dir))), max_ids
    )
    for batch_id in range(registered.next_batch_id(), ledger.issued.next_batch_id()):
        registered.append(
            spec.to_rows(ledger.issued.read_batch(batch_id)).select(*source.columns),
            batch_id,
        )
    return spec.to_rows(ledger.issued.read()).select(
        spec.key, *source.drop("doc_id").columns
    )


def _validate_signups(signups: DataFrame) -> DataFrame:
    reason = first_failed_rule(
        missing_name=all_not_null("customer_name"),
        one_word_name=F.col("customer_name").contains(" "),
    )
    return signups.withColumn("reason", reason)


def _validate_new_products(feed: DataFrame) -> DataFrame:
    reason = first_failed_rule(
        missing_name=all_not_null("product_name"), **feed_validation_rules()
    )
    return feed.filter(F.isnull("product_id")).withColumn("reason", reason)


def _to_customer_rows(issued: DataFrame) -> DataFrame:
    return issued.withColumns(
        {
            "email": email_address("customer_name", "customer_id"),
            "account_created": parse_iso_date("account_created"),
        }
    )


def _to_product_rows(issued: DataFrame) -> DataFrame:
    return issued.withColumns(
        {
            "product_name": title_case("product_name"),
            "price": round_price("price"),
            "rating": round_rating("rating"),
        }
    )


CUSTOMER_REGISTRATION = RegistrationSpec(
    requests=SIGNUPS,
    key="signup_id",
    table=CUSTOMERS,
    counter="customer_id",
    check=_validate_signups,
    to_rows=_to_customer_rows,
    known_from=lambda: time_bucket_start(
        F.unix_date(parse_iso_date("account_created")), DAY
    ),
)
PRODUCT_REGISTRATION = RegistrationSpec(
    requests=PRODUCT_FEED,
    key="feed_id",
    table=PRODUCTS,
    counter="product_id",
    check=_validate_new_products,
    to_rows=_to_product_rows,
    known_from=lambda: F.col("feed_time"),
)
