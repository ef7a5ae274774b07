"""freightlens: freight-forwarding analytics as Spark DataFrame jobs.

Operators in ``freightlens.operators`` are pure functions from DataFrames to a
DataFrame. Jobs in ``freightlens.plans`` read an export folder, run operators
and write published tables. ``freightlens.streaming`` keeps reports current
from streams of new rows.
"""

__version__ = "0.1.0"
