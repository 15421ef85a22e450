"""lakekit: PySpark jobs for a layered film and series data lake.

Start with :mod:`lakekit.jobs` (every job as a function of a Spark session and a folder of landed tables) and
:func:`lakekit.plans.lake.lake_refresh` (RAW to TRUSTED to REFINED, registered in the catalog).
"""

__version__ = "0.1.0"
