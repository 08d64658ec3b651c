"""Parameters of the review rules, queue and drill-down.

Every threshold the rules use is a field here, so a run can be repeated or
tuned without editing code.  The defaults are the settings the review team
works with today.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Payment type codes that move money out of the originating account.
OUTGOING_TYPES = ("TRANSFER", "CASH_OUT")

# The five payment type codes of the source system, exactly as stored.
STANDARD_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Reason codes of the balance-anomaly rule.
IMPOSSIBLE_OLD_BALANCE = "IMPOSSIBLE_OLD_BALANCE"
DRAINS_BALANCE = "DRAINS_BALANCE"
OTHER = "OTHER"

# Reason sentences shown to investigators, first matching condition wins:
# an impossible (zero) balance, then two or more drains, then the fallback.
REASON_TEXT_IMPOSSIBLE = (
    "Outgoing TRANSFER/CASH_OUT when old balance was 0 (balance inconsistency)"
)
REASON_TEXT_DRAINS = "Multiple outgoing transactions drained most of the available balance"
REASON_TEXT_FALLBACK = "Balance anomaly"


@dataclass(frozen=True)
class ReviewParams:
    """All tunable settings of one review run."""

    outgoing_types: tuple[str, ...] = OUTGOING_TYPES
    # rule 1: velocity of outgoing payments in fixed buckets
    window_hours: int = 12
    min_out_tx: int = 6
    # rule 2: balance anomaly signals and daily cases
    min_drain_ratio: float = 0.90
    day_hours: int = 24
    min_large_amount: float = 200000.0
    min_impossible: int = 2
    min_drains: int = 2
    # money is summed exactly as decimals with this many fraction digits
    amount_scale: int = 2
    # queue
    impossible_bonus: float = 1000000000.0
    signal_weight: float = 1000.0
    k: int = 200
    # drill-down
    evidence_limit: int = 30
    context_limit: int = 20
    # previews
    preview_n: int = 5
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def fingerprint(self) -> str:
        """A stable text form of the settings, stored with every table written."""
        items = {k: v for k, v in self.__dict__.items() if k != "extra"}
        return repr(sorted(items.items()))


DEFAULT_PARAMS = ReviewParams()
