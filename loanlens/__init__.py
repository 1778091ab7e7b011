"""Lending-portfolio reporting and credit-risk analytics on Apache Spark."""

from loanlens.marts.portfolio import Portfolio
from loanlens.settings import Settings
from loanlens.sources.feeds import Feeds

__all__ = ["Feeds", "Portfolio", "Settings"]
