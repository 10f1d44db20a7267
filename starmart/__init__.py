"""starmart: build a star schema from raw CRM and ERP extracts on Spark.

Column functions live in :mod:`starmart.functions`, DataFrame operators in
:mod:`starmart.operators`, readers in :mod:`starmart.sources`, warehouse
writers in :mod:`starmart.sinks`, the star build and reports in
:mod:`starmart.plans`, continuous loads in :mod:`starmart.streaming`, and
one ready-to-run job per report or step in :mod:`starmart.jobs`.
"""

__version__ = "0.1.0"
