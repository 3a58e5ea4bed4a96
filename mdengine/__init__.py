"""mdengine: Spark DataFrame operators for manufacturing master data.

The package turns raw ERP extracts (materials, plant views, bills of materials,
suppliers, purchase orders and stock) into analysis-ready outputs:

* ``operators.bom``        multi-level BOM explosion, cost rollup, where-used analysis
* ``operators.quality``    a rule framework that emits one exception table and scorecards
* ``operators.standardize`` conformed names, flags, code labels and change fingerprints
* ``operators.suppliers``  supplier match keys, duplicate ranking, clusters and fuzzy groups
* ``operators.delivery``   on-time delivery scoring, overall and by month
* ``operators.curation``   plant coverage, completeness, inventory totals, curated materials
* ``operators.inventory``  aging mart, bucket summary, excess and obsolete stock
* ``operators.history``    keyed upsert and type 2 history of material records
* ``operators.lateness``   a late-delivery model over order lines
* ``operators.ranking``    skew-safe row numbers and ranks over bounded domains
* ``operators.graph``      connected components by label propagation
* ``sources``              declared schemas, schema-checked scans and sinks
* ``functions``            shared column expressions
* ``plans``                end-to-end batch jobs that write their outputs
* ``streaming``            the same logic as Structured Streaming jobs
* ``queries``              every named report as a function of (spark, data_dir)

Every operator is a pure ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark's own expressions, so Catalyst plans, prunes and
pushes filters down, and the same code runs on a laptop or a cluster.
"""

__all__ = ["session"]
