"""Command-line interfaces for schedulers and operators.

* ``jobs``: run one of the five batch jobs by number
* ``query``: run a predefined query over the archive tables by name
* ``stream``: run a streaming job over the log landing directory
* ``upkeep``: load, refresh and compact the warehouse, and archive raw files
"""
