"""Domain constants for the insurance website."""

from datetime import timedelta

# Possible final actions of a session.
VIEW = "view"
CALCULATION = "calculation"
ADD_TO_CART = "add to cart"

# Traffic channels reported by the site.
CHANNELS = ("organic", "paid", "social", "email", "referral", "direct")

# Price factor per product: mortgage, motor liability, home, health and comprehensive motor
# insurance. A valid quote lies between the min and max base prices multiplied by the factor.
PRICE_FACTORS = {"ИПОТЕКА": 1, "ОСАГО": 2, "ДОМ": 3, "ДМС": 4, "КАСКО": 50}
MIN_BASE_PRICE = 500
MAX_BASE_PRICE = 10_000

PRODUCTS = tuple(PRICE_FACTORS)

# A shorter session is a bounce: the visitor left before reaching a product.
MIN_PRODUCT_SESSION_DURATION = timedelta(seconds=16)

# Maximum inactivity gap (inclusive) between sessions in the same visit.
VISIT_INACTIVITY_GAP = timedelta(minutes=30)
