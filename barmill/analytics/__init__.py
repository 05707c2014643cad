"""Exact metrics derived from bars: candles, indicators, adjustments and market-wide analytics."""
