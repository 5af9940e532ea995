"""Test report boundary conditions on small datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.awkward_shop import TICK
from tests.support import assert_rows, write_shop_tables
from tillflow import reports

START = datetime(2024, 3, 1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def make_sale(price: int | str = 1, time: datetime = START, **overrides) -> dict:
    fields = {
        "price": Decimal(price),
        "quantity": 1,
        "date_time": time,
        "status": "completed",
    }
    return {"customer_id": 1, "product_id": 1, **fields, **overrides}


def make_event(time: datetime = START, **overrides) -> dict:
    return {"customer_id": 1, "product_id": 1, "event_time": time, **overrides}


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark, tmp_path):
    sales = [
        make_sale(10, START - TICK, customer_id=1),
        make_sale(10, START, customer_id=2),
        make_sale(30, START + DAY - TICK, customer_id=3),
        *[make_sale(20, START + DAY, customer_id=4)] * 2,
        *[make_sale(1, START + 2 * DAY, customer_id=5)] * 3,
        make_sale(99, START + WEEK, customer_id=5, status="pending"),
    ]
    assert_rows(
        reports.customer_rfm(
            spark, write_shop_tables(tmp_path, shop_transactions=sales)
        ),
        [
            (1, 3, 1, 10, 1, 1, 2),
            (2, 2, 1, 10, 2, 1, 2),
            (3, 2, 1, 30, 2, 1, 4),
            (4, 1, 2, 40, 4, 4, 5),
            (5, 0, 3, 3, 5, 5, 1),
        ],
    )


def test_abc_class_ends_at_exact_cumulative_share_threshold(spark, tmp_path):
    sales = [
        make_sale(price, product_id=product)
        for product, price in enumerate((40, 40, 15, 4, 1, 0))
    ]
    classes = reports.product_abc_classes(
        spark, write_shop_tables(tmp_path, shop_transactions=sales)
    ).drop("revenue")
    assert_rows(
        classes,
        [
            (0, 1, 0.4, "A"),
            (1, 2, 0.8, "A"),
            (2, 3, 0.95, "B"),
            (3, 4, 0.99, "C"),
            (4, 5, 1.0, "C"),
        ],
    )


def test_exactly_three_standard_deviations_is_not_an_anomaly(spark, tmp_path):
    # Squared deviations from the mean of 10 sum to 108, so the sample standard deviation is 2.
    baseline = [17, 3, 12, 8, 11, 9] + [10] * 22
    latest = {"at top": "16.00", "above": "16.01", "at bottom": "4.00", "below": "3.99"}
    sales = [
        make_sale(price, START + n * DAY, country=key)
        for key in latest
        for n, price in enumerate([*baseline, latest[key]])
    ]
    anomalies = reports.revenue_anomalies(
        spark, write_shop_tables(tmp_path, shop_transactions=sales)
    ).drop("revenue")
    flags = {"at top": "normal", "above": "high", "at bottom": "normal", "below": "low"}
    assert_rows(
        anomalies,
        [
            (country, date(2024, 3, 29), 10.0, 2.0, flag)
            for country, flag in flags.items()
        ],
    )


def test_discount_bands_round_down(spark, tmp_path):
    data_dir = write_shop_tables(
        tmp_path,
        shop_products=[{"doc_id": 1, "product_id": 1, "price": Decimal("0.70")}],
        product_views=[
            make_event(price=Decimal(price))
            for price in ("0.70", "0.64", "0.63", "0.71", "0.77", "0.78")
        ],
        shop_transactions=[make_sale("0.63"), make_sale("0.00")],
    )
    bands = reports.discount_response(spark, data_dir).select(
        "discount_band", "view_count", "sale_count", "sales_per_view"
    )
    assert_rows(
        bands,
        [
            (-20, 1, 0, 0.0),
            (-10, 2, 0, 0.0),
            (0, 2, 0, 0.0),
            (10, 1, 1, 1.0),
            (100, 0, 1, None),
        ],
    )


def test_attribution_window_bounds_are_inclusive(spark, tmp_path):
    sale_times = (START - TICK, START, START + WEEK, START + WEEK + TICK)
    data_dir = write_shop_tables(
        tmp_path,
        product_views=[make_event(doc_id=8), make_event(doc_id=7)],
        shop_transactions=[
            make_sale(time=time, doc_id=doc_id)
            for doc_id, time in enumerate(sale_times)
        ],
    )
    attributed = reports.view_attribution(spark, data_dir).select(
        "sale_doc_id", "view_count", "view_doc_id", "delay_seconds"
    )
    assert_rows(
        attributed,
        [(0, 0, None, None), (1, 2, 7, 0.0), (2, 2, 7, 604_800.0), (3, 0, None, None)],
    )


def test_session_spans_exact_30_minute_gap_and_midnight(spark, tmp_path):
    first_start = START - HALF_HOUR
    second_start = START + HALF_HOUR + TICK
    data_dir = write_shop_tables(
        tmp_path,
        product_views=[
            make_event(first_start),
            make_event(START),
            make_event(START, product_id=2),
            make_event(second_start, product_id=None),
        ],
        shop_transactions=[
            make_sale(price, time)
            for price, time in (
                (1, first_start - TICK),
                (2, first_start),
                (4, second_start - TICK),
                (8, second_start),
                (16, second_start + DAY),
            )
        ],
    )
    assert_rows(
        reports.browsing_sessions(spark, data_dir),
        [
            (1, first_start, START, 3, 2, 2, 6),
            (1, second_start, second_start, 1, 0, 1, 8),
        ],
    )


def test_funnel_allows_equal_timestamps_but_not_out_of_order_stages(spark, tmp_path):
    # Wishlist, purchase and review timestamps per customer. Every customer views the product at START.
    journeys = {
        1: (START, START, START),
        2: (START - TICK, START, START),
        3: (START + TICK, START, START + DAY),
        4: (START, START + TICK, START),
    }
    data_dir = write_shop_tables(
        tmp_path,
        product_views=[make_event(customer_id=customer) for customer in journeys],
        shop_transactions=[
            make_sale(time=purchased_at, customer_id=customer)
            for customer, (_, purchased_at, _) in journeys.items()
        ],
        user_interactions=[
            make_event(
                time,
                customer_id=customer,
                interaction_type=event_type,
                interaction_id=f"{event_type}-{customer}",
            )
            for customer, (wishlisted_at, _, reviewed_at) in journeys.items()
            for event_type, time in (
                ("wishlist_addition", wishlisted_at),
                ("review", reviewed_at),
            )
        ],
    )
    assert_rows(reports.purchase_funnel(spark, data_dir), [(1, 4, 3, 2, 1)])
