"""Column expressions for client names and card join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four groups of four digits and the three spaces between them.
CARD_NUMBER_LENGTH = 19


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. Nulls become empty; both spaces remain."""
    space = F.lit(" ")
    return F.concat_ws("", "last_name", space, "first_name", space, "patronymic")


def card_prefix() -> Column:
    """Return the join key for a card in the bank's database, which right-pads card numbers."""
    return F.substring("card_num", 1, CARD_NUMBER_LENGTH)


def card_trimmed() -> Column:
    """Return the card join key for a transaction: its trimmed card number."""
    return F.trim("card_num")
