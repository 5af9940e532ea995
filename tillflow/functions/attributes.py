"""Column expressions for derived customer, product and purchase attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.domain import COUNTRIES_BY_REGION
from tillflow.functions import ColumnOrName, as_column
from tillflow.functions.measures import PRICE_TYPE

MAIL_DOMAIN = "mail.example"


def region_of(country: ColumnOrName) -> Column:
    """Map a country to its sales region, or to an empty string if it is unmapped or null."""
    matches = [
        F.when(as_column(country).isin(*countries), region)
        for region, countries in COUNTRIES_BY_REGION.items()
    ]
    return F.coalesce(*matches, F.lit(""))


def email_address(name: ColumnOrName, customer_id: ColumnOrName) -> Column:
    """Build an address at `MAIL_DOMAIN` from the name's first two space-separated tokens and the customer ID."""
    name_prefix = F.replace(F.substring_index(name, " ", 2), F.lit(" "))
    return F.concat(
        name_prefix, as_column(customer_id).cast("string"), F.lit(f"@{MAIL_DOMAIN}")
    )


def round_price(price: ColumnOrName) -> Column:
    """Round a supplier price to two decimal places using half-even rounding."""
    return F.bround(price, 2).cast(PRICE_TYPE)


def round_rating(rating: ColumnOrName) -> Column:
    """Round a rating to one decimal place using half-even rounding."""
    return F.bround(rating, 1).try_cast("decimal(2,1)")
