"""Behavioural fraud rules: card use in different cities, and amount probing.

The rules compare each attempt with the previous one for the same card and passport. All holders
of a card share the same debits, so attempts are sorted once per card on a narrow projection, and
only flagged attempts are joined with the holders.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.fraud import codes
from debitwatch.fraud.mart import BankTables, filter_debits, with_cities
from debitwatch.functions.operations import is_rejected
from debitwatch.functions.times import seconds_between
from debitwatch.operators.card_history import SkewedCards, with_previous
from debitwatch.operators.joins import skew_join, union_all
from debitwatch.schemas import FLAG, MONEY, TERMINALS, TEXT, TIME, TRANSACTIONS, columns
from debitwatch.storage import materialize

# A card's first attempt has no predecessor and is compared with this amount.
OPENING_AMOUNT = 1000

ATTEMPT_KEY = ("card_num", "passport_num", "trans_date", "amt", "terminal_city")
COMPARED_COLUMNS = ("trans_date", "amt", "terminal_city")
_TIE_BREAKS = ("trans_id", "amt", "terminal_city")

# Per-card state required by the rules: the last timestamped attempt and, for each event type, the
# latest event time and whether any event exists, with or without a timestamp.
_STATE_NAMES = {codes.DIFFERENT_CITIES: "moved", codes.AMOUNT_PROBING: "probed"}
CARD_STATE_SCHEMA = columns(
    card_key=TEXT,
    trans_date=TIME,
    amt=MONEY,
    terminal_city=TEXT,
    **{f"{name}_at": TIME for name in _STATE_NAMES.values()},
    **{f"has_{name}": FLAG for name in _STATE_NAMES.values()},
)


def previous_amount(opening_amount: int = OPENING_AMOUNT) -> Column:
    """Return the previous attempt's amount, or ``opening_amount`` for a card's first attempt."""
    default_amount = F.lit(opening_amount).cast(MONEY)
    return F.when(F.col("previous").isNull(), default_amount).otherwise(
        F.col("previous.amt")
    )


def amount_drop() -> Column:
    """Return the decrease in amount since the previous attempt."""
    return previous_amount() - F.col("amt")


def city_changed() -> Column:
    """Check whether the city differs from the previous attempt's; null if either is unknown."""
    city = F.col("terminal_city")
    previous_city = F.when(F.col("previous").isNull(), city).otherwise(
        F.col("previous.terminal_city")
    )
    return previous_city != city


def gap_seconds() -> Column:
    """Return the seconds elapsed since the previous attempt."""
    return seconds_between(F.col("previous.trans_date"), F.col("trans_date"))


@dataclass(frozen=True)
class BehaviourRules:
    """The different-cities and amount-probing rules, with no time limits by default.

    Attributes:
        cities_within: maximum gap between attempts for a city change to be flagged.
        probing_within: maximum gap between attempts for a smaller rejected amount to be flagged.
        opening_amount: baseline amount for a card's first attempt when there is no time limit.
    """

    cities_within: timedelta | None = None
    probing_within: timedelta | None = None
    opening_amount: int = OPENING_AMOUNT

    def different_cities(self) -> Column:
        """Check whether the card was used in a different city than on the previous attempt."""
        return city_changed() & _is_gap_within(self.cities_within)

    def amount_probing(self) -> Column:
        """Check whether the attempt was rejected and had a lower amount than the previous one."""
        is_smaller = F.col("amt") < previous_amount(self.opening_amount)
        return is_rejected() & is_smaller & _is_gap_within(self.probing_within)

    def classify(self) -> Column:
        """Return the attempt's event type, or null. A city change takes precedence over probing."""
        return F.when(self.different_cities(), codes.DIFFERENT_CITIES).when(
            self.amount_probing(), codes.AMOUNT_PROBING
        )


NO_TIME_LIMITS = BehaviourRules()


def _is_gap_within(limit: timedelta | None) -> Column:
    return F.lit(True) if limit is None else gap_seconds() <= limit.total_seconds()


def get_debit_attempts(bank: BankTables) -> DataFrame:
    """Return the loaded debits with their terminal cities, each as a separate attempt."""
    return _build_attempts(filter_debits(bank[TRANSACTIONS]), bank[TERMINALS])


def _build_attempts(debits: DataFrame, terminals: DataFrame) -> DataFrame:
    transaction_count = F.when(
        F.col("trans_id").isNotNull(), F.col("terminal_rows")
    ).otherwise(0)
    return with_cities(debits, terminals).select(
        "card_key",
        *COMPARED_COLUMNS,
        "trans_id",
        "oper_result",
        transaction_count.alias("count_transactions"),
    )


def collapse_attempts(attempts: DataFrame) -> DataFrame:
    """Merge retries, i.e. attempts with the same card, timestamp, amount and city."""
    aggregations = {
        "trans_id": F.min("trans_id"),
        "oper_result": F.min("oper_result"),
        "count_transactions": F.sum("count_transactions"),
    }
    keys = [name for name in attempts.columns if name not in aggregations]
    return attempts.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def get_attempts_with_previous(
    bank: BankTables, keep: Column, card_lookup: DataFrame | None = None
) -> DataFrame:
    """Return attempts matching ``keep``, with the card's preceding attempt as ``previous``."""
    skewed_cards = SkewedCards.find(filter_debits(bank[TRANSACTIONS]))
    chunks = skewed_cards.cut(get_debit_attempts(bank), collapse_attempts)
    return with_previous(chunks, _TIE_BREAKS, COMPARED_COLUMNS, keep, card_lookup)


def get_attempts_with_owners(
    bank: BankTables, keep: Column, *owner_columns: str
) -> DataFrame:
    """Return ``get_attempts_with_previous`` joined with card owners, as in ``with_owners``.

    Adds only the card number, the passport number and the requested ``owner_columns``.
    """
    owners = _aggregate_owners(bank).select(
        "card_key", "card_num", "passport_num", *owner_columns
    )
    return get_attempts_with_previous(bank, keep, materialize(owners, "owners"))


def classify_behaviour(
    bank: BankTables, rules: BehaviourRules = NO_TIME_LIMITS
) -> DataFrame:
    """Return each card's flagged attempts with their ``event_type``."""
    event_type = rules.classify()
    return get_attempts_with_previous(bank, event_type.isNotNull()).withColumn(
        "event_type", event_type
    )


def advance_card_states(
    states: DataFrame, debits: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Update each card's state, given its newer debits and all its debits with a null timestamp."""
    event_time_columns = [f"{name}_at" for name in _STATE_NAMES.values()]
    previous_states = states.where(F.col("trans_date").isNotNull()).select(
        "card_key", *COMPARED_COLUMNS, *event_time_columns
    )
    combined = union_all(
        [
            _build_attempts(debits, terminals).withColumn("is_new", F.lit(True)),
            previous_states,
        ]
    )
    chunks = SkewedCards.find(debits).cut(combined, collapse_attempts)
    event_type = NO_TIME_LIMITS.classify()
    has_timestamp = F.col("trans_date").isNotNull()
    affects_state = (
        event_type.isNotNull()
        | F.isnull("is_new")
        | F.col("closes_piece")
        | ~has_timestamp
    )
    lag_columns = ("trans_date", *_TIE_BREAKS)
    # The last timestamped attempt is either the card's last row or precedes a null timestamp.
    attempts = with_previous(chunks, _TIE_BREAKS, lag_columns, affects_state)

    candidate = F.when(has_timestamp, F.struct(*lag_columns)).otherwise(
        F.col("previous")
    )
    timestamp, *tie_breakers = (candidate[name].alias(name) for name in lag_columns)
    nulls_last = (part for value in tie_breakers for part in (value.isNull(), value))
    aggregations = [
        F.max(F.when(timestamp.isNotNull(), F.struct(timestamp, *nulls_last))).alias(
            "last"
        )
    ]
    for code, name in _STATE_NAMES.items():
        is_flagged = F.col("is_new") & (event_type == code)
        previous_time = F.col(f"{name}_at")
        aggregations += [
            F.max(
                F.when(is_flagged, F.col("trans_date")).otherwise(previous_time)
            ).alias(f"{name}_at"),
            (F.count_if(is_flagged | previous_time.isNotNull()) > 0).alias(
                f"has_{name}"
            ),
        ]
    summary = attempts.groupBy("card_key").agg(*aggregations)
    return summary.select("*", "last.*").select(*CARD_STATE_SCHEMA.names)


def get_latest_events(states: DataFrame) -> DataFrame:
    """Return the latest ``event_dt`` for each ``card_key`` and each of its event types."""
    events = (
        F.when(
            F.col(f"has_{name}"),
            F.struct(
                F.lit(code).alias("event_type"), F.col(f"{name}_at").alias("event_dt")
            ),
        )
        for code, name in _STATE_NAMES.items()
    )
    return states.select("card_key", F.inline(F.array_compact(F.array(*events))))


def with_owners(df: DataFrame, bank: BankTables) -> DataFrame:
    """Join each row with every card number and passport that matches its card key.

    Adds their maximum ``client_id``, ``fio`` and ``phone``, plus ``holder_rows``: the number of
    times each of the card's debits appears in the mart because of duplicate dimension rows.
    """
    return skew_join(df, _aggregate_owners(bank), "card_key")


def _aggregate_owners(bank: BankTables) -> DataFrame:
    return bank.holders.groupBy("card_key", "card_num", "passport_num").agg(
        *(F.max(name).alias(name) for name in ("client_id", "fio", "phone")),
        F.count("*").alias("holder_rows"),
    )
