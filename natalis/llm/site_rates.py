"""Rates of an event per site, shrunk towards a common rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BetaPrior:
    """``rate`` is the common rate, ``strength`` how many documents it weighs."""

    rate: float
    strength: float

    def shrink(self, events: Column, documents: Column) -> Column:
        """Posterior mean rate of a site with so many events among its documents."""
        return (events + self.rate * self.strength) / (documents + self.strength)


def fit_prior(sites: DataFrame, events: str, documents: str) -> BetaPrior:
    """Fit a beta prior to the rates of all sites by the method of moments.

    The spread between sites is what remains of the rates' variance after the part
    that chance alone gives sites of their size. Without any spread (one site, or all
    alike) the prior is strong. An empty table gives an even prior.
    """
    e, n = F.col(events), F.col(documents)
    events_all, documents_all, squares, count = sites.agg(
        F.sum(e), F.sum(n), F.sum(e * e / n), F.count("*")).first()
    if not documents_all:
        return BetaPrior(0.5, 2.0)
    rate = min(max((events_all + 0.5) / (documents_all + 1), 1e-6), 1 - 1e-6)
    within = rate * (1 - rate) * count / documents_all
    between = squares / documents_all - (events_all / documents_all) ** 2 - within
    strength = rate * (1 - rate) / between - 1 if between > 1e-9 else 1000.0
    return BetaPrior(rate, min(max(strength, 2.0), 1000.0))
