"""ticketlake: support-desk analytics on Spark.

Tickets, their chat conversations, staff actions and the panel's request log are
processed as Spark DataFrames: KPIs and leaderboards, waiting-customer detection,
paging and search, transcript export with personal-data masking, model-prompt
preparation, state rebuilt from command logs, retention, and rate-limit and
cooldown verdicts over event streams.

Sub-packages:

* ``sources``   - typed reads, schema upgrades, ingest of raw events, sinks.
* ``functions`` - reusable column expressions (status sets, masking, folding).
* ``operators`` - DataFrame-to-DataFrame operators, one module per domain.
* ``plans``     - runnable jobs of ``(spark, data_dir)`` that wire sources to operators.
* ``streaming`` - Structured Streaming forms of the ingest and stateful operators.
"""

__version__ = "0.1.0"
