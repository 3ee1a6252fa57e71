"""hopframe: Spark jobs for traceroute and ping measurement data.

The package turns the data of a measurement campaign into DataFrame jobs:

* submit   - probe CSV files and target lists become packed, addressed probe messages;
* dispatch - probe messages are routed to agent instances and expanded into a send plan;
* track    - send outcomes become counters and per-measurement progress;
* publish  - captured replies are validated, encoded and packed into reply messages;
* ingest   - reply messages are decoded into a date-partitioned reply table with retention.

Every operator is a plain function from DataFrames to a DataFrame, shared by batch and
Structured Streaming jobs. Sub-packages:

``functions``  Column expressions (addresses, wire frames, scans) and Arrow codecs.
``sources``    Message logs, probe files and table sinks.
``operators``  The jobs of each flow.
``plans``      End-to-end jobs that read a folder of tables and return a result.
``streaming``  Structured Streaming versions of the long-running jobs.
"""

__version__ = "0.1.0"
