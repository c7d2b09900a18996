"""tavern: Spark jobs for a small online game's event pipeline.

The game turns HTTP requests (sword and shield shop purchases, guild joins
and leaves) into JSON events on a message log.  This package rebuilds that
pipeline as Spark jobs over tables:

* ``plans.requests``   - request log -> typed events with prices and guild counters
* ``plans.landing``    - message log -> landed Parquet tables (batch)
* ``streaming``        - the same landing and live aggregates with Structured Streaming
* ``plans.reports``    - spending, item and guild reports over the landed events
* ``plans.quality``    - log hygiene: duplicates, late records, bad records, audits
* ``plans.activity``   - player activity, sessions and guild history
* ``plans.analytics``  - sketches, graph metrics and learned models over the events
"""

__version__ = "0.1.0"
