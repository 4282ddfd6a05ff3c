"""ovenline: batch and streaming analytics for a food-delivery shop, on Spark.

The library reads the shop's raw exports (order lines, delivery records, the
courier register and the menu), stages them, and computes the delivery
reports as DataFrame plans.  Everything is expressed with the DataFrame API so
Catalyst can prune columns, push filters into the scans and choose join
strategies from measured sizes.

Subpackages:

* ``functions``  - column expressions: absent-value tokens, time parts, text clean-up.
* ``operators``  - DataFrame-to-DataFrame building blocks and the reports.
* ``sources``    - raw tables, CSV text, JDBC and catalog tables.
* ``plans``      - jobs that read tables from a folder and run a report or a refresh.
* ``streaming``  - Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"
