"""tarmac: a Spark-native medallion pipeline for airline booking feeds.

Raw CSV feeds (bookings, passengers, flights, airports) are landed, appended
to bronze tables by file streams, cleaned and checked into silver tables,
folded into type-2 history, published as a star schema with surrogate keys,
and exported to a typed serving store.

Packages:

* ``functions`` - column expressions (title case, parsing, keys, rules, money).
* ``operators`` - reusable DataFrame operators (dedup, SCD2, as-of join,
  upsert, quantiles, skew handling).
* ``sources`` - feed specs, landing, schema pinning and table storage.
* ``streaming`` - Structured Streaming hops (bronze, silver, running aggregates).
* ``plans`` - the composed jobs, one function per dataset or report.
"""

__version__ = "0.1.0"
