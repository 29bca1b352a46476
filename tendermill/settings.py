"""Per-portal configuration: base URL, parsing rules and anomaly thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from tendermill.functions.numbers import RESULT_PRICE_STRIP_TOKENS
from tendermill.functions.text import BID_ID_PATTERN
from tendermill.schemas import MONEY


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a bid: fewer than ``min_quotes`` priced quotes, or a spread above ``max_spread_pct``."""

    min_quotes: int = 3
    max_spread_pct: int = 100


@dataclass(frozen=True)
class Settings:
    """Configuration for one portal. Plans that depend on any of these values take a ``settings`` argument."""

    # The base URL for resolving relative links, and the regex that standard bid IDs match.
    origin: str = "https://bids.portal.example"
    id_pattern: str = BID_ID_PATTERN
    limits: AnomalyThresholds = AnomalyThresholds()
    # Overall risk is MEDIUM when the flag count exceeds the first threshold and HIGH when it exceeds the second.
    risk_limits: Sequence[int] = (1, 5)
    # Whether technical qualification requires an exact match on the status "qualified" instead of a substring match.
    strict_status: bool = False
    # Tokens to strip from result prices. If None, these prices are parsed like any other amount.
    result_price_marks: Sequence[str] | None = RESULT_PRICE_STRIP_TOKENS
    # The number of decimal places that amounts are rounded to during cleaning.
    amount_places: int = MONEY.scale
    # Whether the mean spread counts each bid once, rather than once per evaluation.
    spread_per_bid: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.amount_places <= MONEY.scale:
            raise ValueError(f"stored amounts have 0 to {MONEY.scale} places")

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> "Settings":
        """Build settings from a mapping such as parsed JSON, using defaults for missing keys."""
        return cls(
            **{**values, "limits": AnomalyThresholds(**values.get("limits", {}))}
        )


DEFAULTS = Settings()
