"""Intermediate tables of the corpus operators, see :mod:`ledgerlens.saved_tables`."""

from ledgerlens.saved_tables import discard, only_result, saved

__all__ = ["discard", "only_result", "saved"]
