"""martforge: raw relational exports turned into tested, analysis-ready tables
with Spark DataFrames.

Subpackages:

* :mod:`martforge.sources` reads CSV exports, replaces catalog tables whole and
  audits loads;
* :mod:`martforge.functions` holds column expressions (flags, tiers, pointers);
* :mod:`martforge.operators` holds domain-free operators: staging projections,
  joins, lookup-driven pivots, ordered lists, data checks and pointer walks;
* :mod:`martforge.plans` defines the creature catalogue's layers, its declared
  checks, the refresh and the runnable jobs;
* :mod:`martforge.streaming` keeps totals current while files arrive.
"""

__version__ = "0.1.0"
