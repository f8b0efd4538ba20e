"""streamlens: click-stream and text analytics as plain Spark DataFrame functions.

The same operators run on batch tables and on Structured Streaming:

* ``streamlens.sources``    -- text, collections, sockets, message logs, generators
* ``streamlens.functions``  -- column expressions (tokenising, parsing, rendering) and
                               wrappers for caller-supplied Python functions
* ``streamlens.operators``  -- projections, running aggregates, repartitioning,
                               event-time watermark audits, word counting
* ``streamlens.sinks``      -- files, console, message topics, JDBC and key-value,
                               search and wide-column stores through client factories
* ``streamlens.streaming``  -- stateful streaming versions of the running operators
* ``streamlens.plans``      -- end-to-end jobs over the click, message, text and
                               number tables, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
