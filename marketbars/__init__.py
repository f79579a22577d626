"""Spark-native engine for daily equity bars.

The package turns landed ticker lists and vendor bar feeds into a clean,
calendar-aligned panel, computes technical indicators per symbol, flags the
market regime, trend and pullback entries, and studies signal outcomes.
Every operator is a lazy ``DataFrame -> DataFrame`` function; only the stage
runners in :mod:`marketbars.plans.stages` read, write or run eager checks.
"""

__version__ = "0.1.0"
