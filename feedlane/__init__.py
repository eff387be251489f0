"""feedlane: Spark jobs for a social-media posting feed.

The posting service publishes three linked records per posting event -- a post
("pin"), its location ("geo") and the posting user -- to message topics and
streams.  This package cleans those feeds with one set of DataFrame operators
shared by batch jobs and Structured Streaming, and answers engagement questions
(top category or user per group, exact medians, sign-ups per year, ...) over
their joins.

Sub-packages:

* ``functions``  -- column expressions (parsers, placeholders, bands, times)
* ``operators``  -- reusable DataFrame operators (dedupe, top-k, exact median,
                    pre-aggregated joins, sketches)
* ``sources``    -- readers and writers (feed tables, topic archives, CSV,
                    JDBC, message encoders)
* ``plans``      -- the batch jobs: cleaners, reports, audits, refresh job
* ``streaming``  -- the streaming jobs: decoders, cleaners, sinks, metrics
"""

__version__ = "0.3.2"

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
