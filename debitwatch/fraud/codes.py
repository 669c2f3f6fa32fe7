"""Event type codes used in the fraud report and by investigators."""

INVALID_PASSPORT = "1"
EXPIRED_ACCOUNT = "2"
DIFFERENT_CITIES = "3"
AMOUNT_PROBING = "4"
