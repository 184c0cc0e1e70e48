"""Configurable parameters for payment fairness, insured values and risk scoring."""

from dataclasses import dataclass, field
from datetime import date


def current_year() -> int:
    return date.today().year


@dataclass(frozen=True)
class RiskRules:
    """Risk scoring parameters.

    Attributes:
        as_of_year: The year whose insured value is compared with the value at maturity.
        payment_threshold: Minimum ratio of total to invalid payments that flags a policy as unfair.
        growth_rate: Annual growth rate of the insured value.
        fair_rate: Threshold that remaining growth, as a fraction of the current value, must
            exceed for a policy to be low risk.
        unfair_rate: The equivalent threshold for a policy flagged as unfair.
    """

    as_of_year: int = field(default_factory=current_year)
    payment_threshold: int = 2
    growth_rate: float = 0.25
    fair_rate: float = 0.10
    unfair_rate: float = 2.0

    def __post_init__(self) -> None:
        if self.payment_threshold < 1 or self.payment_threshold != int(
            self.payment_threshold
        ):
            raise ValueError("payment_threshold must be a whole number of at least 1")
        if self.growth_rate <= -1:
            raise ValueError("growth_rate must be above -1")


# By default, the named reports are computed as of the end of this year.
REPORTING_YEAR = 2024
REPORTING_RULES = RiskRules(as_of_year=REPORTING_YEAR)
