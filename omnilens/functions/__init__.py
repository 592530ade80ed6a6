"""Column expressions: fiscal calendar, business keys, rolling-date helpers."""

from omnilens.functions import calendar, keys

__all__ = ["calendar", "keys"]
