"""Business rules for the statement, centralized so they can be changed in one place."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

OTHER = "Other"
TOTAL = "Total"


@dataclass(frozen=True)
class FinancingRate:
    """The share of a purchase that a lender finances, for funding dates on or after ``since``."""

    lender: str
    rate: Decimal
    since: date | None = None


@dataclass(frozen=True)
class Policy:
    """Tax, financing and region rules, with defaults for the Mexican resale business."""

    currency: str = "MXN"

    # The margin includes VAT for every deal type except the exempt one.
    vat_rate: Decimal = Decimal("0.16")
    vat_exempt_deal_type: str = "compra-venta"

    # Financed share of the purchase by lender, with a default for all other lenders.
    financing_rates: tuple[FinancingRate, ...] = (
        FinancingRate("IDB", Decimal("0.85")),
        FinancingRate("BBVA", Decimal("0.80")),
        FinancingRate("BBVA", Decimal("0.88"), since=date(2025, 7, 1)),
    )
    default_financing_rate: Decimal = Decimal("0.80")

    # Minimum sales for a label to be reported as its own region, the default for missing labels,
    # and the labels that are exempt from the minimum.
    min_rows_per_region: int = 50
    default_region: str = "EDO MEX"
    always_shown_regions: tuple[str, ...] = ("GUANAJUATO",)


DEFAULT_POLICY = Policy()
