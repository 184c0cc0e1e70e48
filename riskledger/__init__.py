"""Insurance claims analytics and word statistics on Apache Spark."""

from riskledger.rules import RiskRules

__all__ = ["RiskRules"]
