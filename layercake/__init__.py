"""layercake: bronze, silver and gold refresh of REST API entities on Spark.

Raw records of three entity types (characters, episodes, locations), or the raw
API pages they come from, are refined into loosely typed bronze tables, typed and
cleaned silver dimensions and bridges, and gold join views. Every step is a
DataFrame transformation planned by Catalyst; nothing runs row by row on the
driver.

Subpackages:

- ``functions``: Column -> Column building blocks (cleaning, id lists, dates, JSON).
- ``sources``: reading record tables and API pages, landing, CSV exchange.
- ``operators``: DataFrame -> DataFrame steps (current rows, dimensions, bridges,
  views, quality checks, reports, sketches).
- ``plans``: whole refresh jobs that write tables and gate each layer.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one function per query, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
