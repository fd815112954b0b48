"""Column expressions shared across operators."""

from fleetcost.functions import measures, timeaxis

__all__ = ["measures", "timeaxis"]
