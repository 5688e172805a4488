"""Product reports: quoted amounts, conversion funnels, cart values and product affinity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    row_number,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from tidemart.domain import ADD_TO_CART, CALCULATION, VIEW
from tidemart.functions.amounts import amount_or_zero, sum_amounts
from tidemart.functions.sessions import has_action, is_cart, is_quote
from tidemart.functions.times import (
    WEEK,
    to_micros,
    micros_between,
    utc_date,
    utc_month,
)
from tidemart.operators.days import fill_missing_dates, span
from tidemart.operators.hot_keys import HotKeys
from tidemart.operators.joins import SideTable
from tidemart.operators.ordered import OrderedGroups, nearest_non_null
from tidemart.schemas import SESSION_ORDER
from tidemart.sources.workspace import materialize

_USER_PRODUCT_KEY = ["user_id", "name_link"]


def compute_amount_trend(sessions: DataFrame) -> DataFrame:
    """Compute daily amounts per product, with rolling 7-day and month-to-date totals."""
    session_date = utc_date("session_start")
    daily_amounts = (
        sessions.filter("name_link IS NOT NULL")
        .groupBy("name_link", session_date.alias("session_date"))
        .agg(F.sum("purchase_amount").alias("amount"))
    )
    product_window = Window.partitionBy("name_link").orderBy("session_date")
    month_window = product_window.partitionBy(
        "name_link", trunc("session_date", "month")
    )
    amount_7d = amount_or_zero(F.sum("amount").over(product_window.rowsBetween(-6, 0)))
    prev_amount_7d = F.sum("amount").over(product_window.rowsBetween(-13, -7))
    return fill_missing_dates(
        daily_amounts, ["name_link"], "session_date", span(sessions, session_date)
    ).select(
        "name_link",
        "session_date",
        amount_or_zero("amount").alias("amount"),
        amount_7d.alias("amount_7d"),
        amount_or_zero(F.sum("amount").over(month_window)).alias("month_to_date"),
        try_divide(amount_7d.cast("double"), prev_amount_7d.cast("double")).alias(
            "week_ratio"
        ),
    )


def get_top_users(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top users by amount per month and product, with their share of the total.

    Spark applies the limit on `place` within each task before the shuffle, so no single
    partition has to hold all of a product's users.
    """
    group_cols = ["session_month", "name_link"]
    priced_sessions = sessions.filter(
        "name_link IS NOT NULL AND purchase_amount IS NOT NULL"
    ).withColumn("session_month", utc_month("session_start"))
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("amount"), "user_id")
    top_users = (
        priced_sessions.groupBy(*group_cols, "user_id")
        .agg(count("*").alias("quotes"), F.sum("purchase_amount").alias("amount"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    totals = priced_sessions.groupBy(*group_cols).agg(
        F.sum("purchase_amount").alias("total")
    )
    share_expr = "try_divide(double(amount), double(total)) AS share"
    return top_users.join(totals, group_cols).selectExpr(
        *group_cols, "place", "user_id", "quotes", "amount", share_expr
    )


def compute_funnel(
    sessions: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Count the users per product at each funnel step: view, then quote, then add to cart.

    The quote and the cart must both occur within `conversion_window` of the user's first view.
    """
    events = sessions.filter("name_link IS NOT NULL")
    hot_keys = HotKeys.of(events, _USER_PRODUCT_KEY)

    def filter_by_action(action: str) -> DataFrame:
        return events.filter(has_action(action)).select(
            *_USER_PRODUCT_KEY, "session_start"
        )

    def add_funnel_step(
        users: DataFrame, prev_step: str, action: str, step: str
    ) -> DataFrame:
        in_window = micros_between("viewed", "session_start") <= to_micros(
            conversion_window
        )
        is_conversion = in_window & expr(f"session_start > {prev_step}")
        return (
            hot_keys.join(filter_by_action(action), users, "right")
            .groupBy(*users.columns)
            .agg(F.min(when(is_conversion, col("session_start"))).alias(step))
        )

    viewed = (
        filter_by_action(VIEW)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min("session_start").alias("viewed"))
    )
    calculated = add_funnel_step(viewed, "viewed", CALCULATION, "calculated")
    return (
        add_funnel_step(calculated, "calculated", ADD_TO_CART, "carted")
        .groupBy("name_link")
        .agg(*[count(step).alias(step) for step in ("viewed", "calculated", "carted")])
        .withColumn("conversion", expr("carted / viewed"))
    )


def find_abandoned_quotes(sessions: DataFrame, min_age: timedelta = WEEK) -> DataFrame:
    """Return each user's latest quote per product if at least `min_age` old with no cart since."""
    is_quote_event = is_quote()
    quote_age = micros_between(
        "last.session_start", sessions.agg(F.max("session_start")).scalar()
    )
    return (
        _filter_quotes_and_carts(sessions)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            F.max(
                when(is_quote_event, struct(*SESSION_ORDER, "purchase_amount"))
            ).alias("last"),
            count_if(is_quote_event).alias("quotes"),
            F.min(when(is_quote_event, col("purchase_amount"))).alias("lowest_amount"),
            F.max(when(is_cart(), col("session_start"))).alias("last_cart"),
        )
        .filter("last_cart IS NULL OR last_cart < last.session_start")
        .filter(quote_age >= to_micros(min_age))
        .select(
            *_USER_PRODUCT_KEY,
            "last.session_id",
            "last.session_start",
            "last.purchase_amount",
            "quotes",
            "lowest_amount",
        )
    )


def calculate_cart_values(
    sessions: DataFrame, max_quote_age: timedelta = timedelta(days=30)
) -> DataFrame:
    """Aggregate daily carts per product, valuing each at the user's latest unexpired quote."""
    events = (
        _filter_quotes_and_carts(sessions)
        .select(
            *_USER_PRODUCT_KEY,
            *SESSION_ORDER,
            "purchase_amount",
            is_cart().alias("is_cart"),
        )
        .filter("is_cart OR purchase_amount IS NOT NULL")
    )
    quote_struct = expr("if(is_cart, NULL, struct(session_start, purchase_amount))")
    is_valid = micros_between("quote.session_start", "session_start") <= to_micros(
        max_quote_age
    )
    cart_value = when(is_valid, col("quote.purchase_amount"))
    return (
        OrderedGroups.of(
            events, _USER_PRODUCT_KEY, ["session_start", "is_cart", "session_id"]
        )
        .looking_back(quote=nearest_non_null(quote_struct))
        .rows.filter("is_cart")
        .groupBy(utc_date("session_start").alias("session_date"), "name_link")
        .agg(
            count("*").alias("carts"),
            count(cart_value).alias("valued_carts"),
            sum_amounts(cart_value).alias("cart_value"),
        )
    )


def calculate_product_affinity(
    sessions: DataFrame, min_support_pct: float = 1
) -> DataFrame:
    """Compute support, confidence and lift for pairs in at least `min_support_pct`% of baskets.

    A pair can only be frequent if both of its products are, so infrequent products are pruned
    first (Apriori). Identical baskets are then aggregated before being exploded into pairs.
    """
    items = materialize(
        _filter_quotes_and_carts(sessions).select(*_USER_PRODUCT_KEY).distinct(),
        "basket-items",
    )
    basket_count = items.select("user_id").distinct().count()
    scaled_threshold = basket_count * min_support_pct
    product_counts = items.groupBy("name_link").agg(count("*").alias("holders"))
    frequent_products = SideTable.of(
        product_counts.filter(col("holders") * 100 >= scaled_threshold),
        "frequent-products",
    )
    return (
        frequent_products.join_to(items, ["name_link"])
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("name_link", "holders"))).alias("basket"))
        .groupBy("basket")
        .count()
        .selectExpr("*", "explode(basket) AS one")
        .selectExpr("one", "explode(array_remove(basket, one)) AS other", "`count`")
        .groupBy("one", "other")
        .agg(F.sum("count").alias("users"))
        .filter(col("users") * 100 >= scaled_threshold)
        .selectExpr(
            "one.name_link AS product",
            "other.name_link AS other_product",
            "users",
            f"users / {basket_count} AS support",
            "users / one.holders AS confidence",
            f"(users / one.holders) / (other.holders / {basket_count}) AS lift",
        )
    )


def _filter_quotes_and_carts(sessions: DataFrame) -> DataFrame:
    is_quote_or_cart = col("action_type").isin(CALCULATION, ADD_TO_CART)
    return sessions.filter(is_quote_or_cart & isnotnull("name_link"))
