"""Maintain reminders for wishlist additions that were not followed by a sale.

A matching sale removes a reminder however late it arrives, and a late addition must be matched against old sales,
so no watermark can bound the state. Additions and aggregated sales are therefore stored in tables partitioned by
period, and each batch re-evaluates only the additions it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import is_sale
from tillflow.functions.times import DAY, WEEK, to_micros, shift_timestamp, time_bucket
from tillflow.functions.validation import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.unions import union_by_name
from tillflow.plans.journeys.wishes import get_valid_wishlist_additions
from tillflow.scratch import scratch_table
from tillflow.sinks.history import History
from tillflow.sources.tables import INTERACTIONS, TRANSACTIONS
from tillflow.streaming.lateness import ALLOWED_LATENESS
from tillflow.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

REMINDER_DELAY = WEEK
PERIOD = 4 * REMINDER_DELAY

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_SCHEMA = """interaction_id string, customer_id bigint, product_id bigint, event_time timestamp,
    due_time timestamp, period bigint"""


def stream_abandoned_wishlists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of wishlist additions that the customer did not buy within a week.

    An addition is included once the latest purchase across all customers is over an hour past the end of that week.
    """
    with StreamJob(spark, output_dir, pace) as job:
        purchases = job.read(TRANSACTIONS, data_dir).select(
            *_CUSTOMER_PRODUCT_KEY, "date_time", "status"
        )
        events = union_by_name(
            get_valid_wishlist_additions(job.read(INTERACTIONS, data_dir)), purchases
        )
        reminders = _ReminderSink(job, events)
        job.start(
            "reminders",
            events,
            reminders.update,
            [reminders.table, reminders.wishes, reminders.sales],
        )
    return reminders.table.read().drop("period")


class _ReminderSink:
    """Maintains the reminder `table` and its state. `events` is the union of wishlist additions and purchases."""

    def __init__(self, job: StreamJob, events: DataFrame):
        self.table = job.upsert_table("reminders", _SCHEMA, "period")
        self.wishes = job.history(
            "wishes", _get_wishlist_events(events).schema, "event_time"
        )
        self.sales = History(
            job.spark,
            f"{job.folder}/weekly_sales",
            _aggregate_weekly_sales(events).schema,
            F.col("week"),
            4,
        )
        self.clock = job.batch_table("clock")

    def update(self, events: DataFrame, batch_id: int) -> None:
        self.wishes.append(_get_wishlist_events(events), batch_id)
        self.sales.append(_aggregate_weekly_sales(events), batch_id)
        previous_micros, current_micros = self._advance_clock(events, batch_id)
        additions = scratch_table(
            self._wishes_to_judge(
                events,
                batch_id,
                _get_due_cutoff_micros(previous_micros),
                _get_due_cutoff_micros(current_micros),
            )
        )
        weeks = self.sales.slots_of(
            additions.withColumn("week", time_bucket("event_time", REMINDER_DELAY))
        )
        sales = self.sales.read(
            weeks | {week + 1 for week in weeks}, before=batch_id + 1
        )
        updates = _flag_purchased_items(additions, sales).withColumn(
            "period", time_bucket("event_time", PERIOD)
        )
        self.table.merge(updates, batch_id, _merge_reminders)

    def _advance_clock(
        self, events: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Update the latest purchase time and return its values before and after this batch, in microseconds."""
        previous_micros = (
            self.clock.read_batch(batch_id - 1).first()[0] if batch_id else None
        )
        latest_micros = F.greatest(
            F.max(F.unix_micros("date_time")), F.lit(previous_micros).cast("bigint")
        )
        self.clock.append(events.agg(latest_micros.alias("newest_micros")), batch_id)
        return previous_micros, self.clock.read_batch(batch_id).first()[0]

    def _wishes_to_judge(
        self, events: DataFrame, batch_id: int, previous_cutoff: int, cutoff: int
    ) -> DataFrame:
        """Return newly due additions, plus previously due ones whose customer and product appear in the batch."""
        event_micros = F.unix_micros("event_time")
        days = range(previous_cutoff // to_micros(DAY), cutoff // to_micros(DAY) + 1)
        newly_due = self.wishes.read(days, before=batch_id + 1).filter(
            (event_micros >= previous_cutoff) & (event_micros < cutoff)
        )
        if batch_id == 0:
            return newly_due
        # A sale can match additions from the same day or the preceding week.
        batch_days = self.wishes.slots_of(
            events.select(F.coalesce("event_time", "date_time").alias("event_time"))
        )
        candidates = self.wishes.read(
            {
                day - offset
                for day in batch_days
                for offset in range(REMINDER_DELAY.days + 1)
            },
            batch_id + 1,
        )
        return union_by_name(
            newly_due,
            lookup_join(
                candidates.filter(event_micros < previous_cutoff),
                events.select(*_CUSTOMER_PRODUCT_KEY).distinct(),
                _CUSTOMER_PRODUCT_KEY,
                "semi",
            ),
        )


def _get_wishlist_events(events: DataFrame) -> DataFrame:
    return (
        events.filter(all_not_null("interaction_id"))
        .select("interaction_id", *_CUSTOMER_PRODUCT_KEY, "event_time")
        .distinct()
        .withColumn("due_time", shift_timestamp("event_time", REMINDER_DELAY))
    )


def _aggregate_weekly_sales(events: DataFrame) -> DataFrame:
    """Return the first and last sale time per customer, product and weekly bucket.

    A one-week reminder window spans the end of one bucket and the start of the next, so if it contains any sale,
    it contains one of these.
    """
    return (
        events.filter(is_sale() & all_not_null(*_CUSTOMER_PRODUCT_KEY, "date_time"))
        .groupBy(
            *_CUSTOMER_PRODUCT_KEY,
            time_bucket("date_time", REMINDER_DELAY).alias("week"),
        )
        .agg(F.min("date_time").alias("first"), F.max("date_time").alias("last"))
    )


def _get_due_cutoff_micros(latest_micros: int | None) -> int:
    """Return the event time in microseconds before which additions are due, given the latest purchase time."""
    return (
        -(2**63)
        if latest_micros is None
        else latest_micros - to_micros(REMINDER_DELAY + ALLOWED_LATENESS)
    )


def _flag_purchased_items(additions: DataFrame, weekly_sales: DataFrame) -> DataFrame:
    """Return distinct additions, flagged as `bought` if a matching sale falls between `event_time` and `due_time`."""
    matching_sales = (
        weekly_sales.join(
            additions.select(*_CUSTOMER_PRODUCT_KEY).distinct(),
            _CUSTOMER_PRODUCT_KEY,
            "semi",
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "week")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    week = time_bucket("event_time", REMINDER_DELAY)
    joined = lookup_join(
        additions.withColumn("week", F.explode(F.array(week, week + 1))),
        matching_sales,
        [*_CUSTOMER_PRODUCT_KEY, "week"],
    )
    window_bounds = F.col("event_time"), F.col("due_time")
    has_sale_in_window = F.col("first").between(*window_bounds) | F.col("last").between(
        *window_bounds
    )
    return joined.groupBy(*additions.columns).agg(
        (F.count_if(has_sale_in_window) > 0).alias("bought")
    )


def _merge_reminders(listed: DataFrame, verdicts: DataFrame) -> DataFrame:
    return listed.join(verdicts, "interaction_id", "anti").unionByName(
        verdicts.filter(~F.col("bought")).drop("bought")
    )
