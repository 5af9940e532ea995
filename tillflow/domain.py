"""Domain constants. Comparisons with stored strings are case- and whitespace-sensitive."""

# Product categories.
CATEGORIES = ("Electronics", "Books", "Clothing", "Home & Garden")

# Purchase statuses. Only completed purchases count as sales.
COMPLETED = "completed"
PENDING = "pending"
CANCELED = "canceled"
STATUSES = (COMPLETED, PENDING, CANCELED)

# ID counters can reset, so events are identified by composite keys.
PURCHASE_KEY_COLUMNS = ("transaction_id", "date_time")
VIEW_KEY_COLUMNS = ("view_id", "event_time", "customer_id", "product_id")

# Payment methods.
PAYMENT_METHODS = ("credit card", "PayPal", "bank transfer")

# Sales regions and their countries. Unlisted countries have an empty region.
COUNTRIES_BY_REGION = {
    "Asia": ("India", "Russia", "China"),
    "Europe": ("Germany", "France", "England"),
    "North_America": ("USA", "Mexico", "Canada"),
}
COUNTRIES = tuple(
    country for countries in COUNTRIES_BY_REGION.values() for country in countries
)

# Customer-product interaction types other than views and purchases.
WISHLIST_ADDITION = "wishlist_addition"
REVIEW = "review"
RATING = "rating"
INTERACTION_TYPES = (WISHLIST_ADDITION, REVIEW, RATING)

# Log levels.
INFO = "INFO"
WARNING = "WARNING"
ERROR = "ERROR"
LOG_LEVELS = (INFO, WARNING, ERROR)
