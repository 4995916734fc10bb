"""Batch and streaming computation of parking prices from occupancy readings with Apache Spark."""

from curbrate.rules import CompetitionRule, DemandRule, LinearRule

__all__ = ["CompetitionRule", "DemandRule", "LinearRule"]
