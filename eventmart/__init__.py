"""eventmart: a Spark job that turns raw insurance policy events into a star-schema warehouse.

The package is organised by role:

* ``functions``  - column expressions (typing, policy-type decoding, validation rules)
* ``sources``    - readers for the three feeds (staged extract, JSON Lines deliveries, partner feed)
* ``operators``  - reusable DataFrame operators (dense keys, first/latest per key, components)
* ``plans``      - the jobs themselves: quality, model, marts, analytics, warehouse refresh
* ``streaming``  - Structured Streaming versions of ingest and the incremental marts
"""

__version__ = "0.1.0"
