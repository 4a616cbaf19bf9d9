"""Spark-native warehouse for an online shop.

Turns the shop's business tables and app click log into dimensions, facts, daily, trailing-window
and lifetime summaries, and daily reports. Every table is a DataFrame function of its inputs and a
business date; loading and writing are separate steps in :mod:`shopmart.plans.loads` and
:mod:`shopmart.sources.files`.
"""

from shopmart.constants import DEFAULT_DAY, OPEN_DATE

__all__ = ["DEFAULT_DAY", "OPEN_DATE"]
