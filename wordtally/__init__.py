"""Word statistics over message topics and text files, built on Spark DataFrames.

The package counts the words of topic payloads and text files, keeps the latest
count of each word in a keyed store with protobuf and JSON records, and keeps a
ledger of consumed offsets so that a stream can resume where it stopped.

Layout:

* ``sources``   -- readers for topic records, text lines and the offset ledger.
* ``functions`` -- column expressions: UTF-8 repair, tokenising, record encodings,
  ledger parsing and batch clocks.
* ``operators`` -- reusable DataFrame transforms (word counts, top-k with ties,
  ordered gap finding).
* ``plans``     -- the jobs, each a function of ``(spark, root)`` that reads the
  tables under ``root`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs: the keyed word store, per-batch
  statistics, running totals and event-time windows.
"""

__version__ = "0.1.0"
