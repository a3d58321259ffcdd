"""clickloom: clickstream analytics for an online shop, written as Spark DataFrame jobs.

The package turns raw shopper events (clicks, searches, cart adds, checkouts) into
enriched events, sessions, per-minute and per-hour counters, conversion and revenue
metrics, trending products and serving tables.  Every job is a plain
``DataFrame -> DataFrame`` function that runs the same way on a laptop and on a
cluster; the streaming forms reuse the batch operators under Structured Streaming.

Layout:

* ``clickloom.functions``  column expressions (bot flags, address parsing, text to number)
* ``clickloom.sources``    table readers, topic codecs, Avro files, archive, serving tables
* ``clickloom.operators``  the batch operators (enrichment, metrics, sessions, serving)
* ``clickloom.streaming``  Structured Streaming jobs built from the same operators
* ``clickloom.plans``      named end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
