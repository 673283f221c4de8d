"""cityair: air-quality and weather analytics for many cities, built on Spark DataFrames.

The package turns landed provider responses, raw reading messages and daily history
files into per-city baselines, enriched readings, deduplicated alerts and the
snapshot views a monitoring dashboard reads, in batch and on streams.
"""

from cityair.settings import Settings

__all__ = ["Settings"]
