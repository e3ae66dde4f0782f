"""Catalog analytics for film and TV title feeds, built on Spark DataFrames.

Sub-packages:

* ``sources``    - declared schemas, feed flattening, CSV and keyed stores
* ``functions``  - column expressions (text cleaning, bands)
* ``operators``  - DataFrame -> DataFrame steps (cleaning, scoring, reports,
  themes, similarity, models)
* ``plans``      - whole jobs over a folder of landed tables
* ``streaming``  - the ingests and the valuation run as streams
"""

__version__ = "0.2.0"
