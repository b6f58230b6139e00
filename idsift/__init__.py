"""Score user identifiers (logins, emails, mobile advertising ids) for abnormality on Spark.

The package is organised as:

* ``idsift.functions`` - Column -> Column expressions (identifier forms, spelling features,
  count parsing, seeded hash randomness).
* ``idsift.operators`` - DataFrame -> DataFrame operators (graph counts, properties,
  validation, sampling, scaling, the Isolation Forest, score reports, sketches).
* ``idsift.sources`` - readers and writers for the edge, neighbours, properties and scores tables.
* ``idsift.plans`` - multi-stage jobs with durable stage outputs (scoring runs, merges).
* ``idsift.streaming`` - Structured Streaming jobs over arriving edges and requests.
* ``idsift.jobs`` - ready-made jobs over a directory of tables, one per report or run.
"""

__version__ = "0.1.0"
