"""ordermart: a retail order warehouse built on Spark DataFrames.

Source tables of an order-management system (orders, items, status history,
adjustments, ship groups, routing changes, stock movements, cost versions,
codes and landed files) are turned into warehouse facts and dimensions, plus
the reports, monitors, loaders and refresh jobs that run on them.

Layout:
    functions/  column expressions (date keys, calendar parts, code mappings)
    operators/  reusable DataFrame -> DataFrame steps (latest row, milestones,
                conditional sums, forward as-of lookup, fact keys, upserts)
    sources/    reading source tables, landed files, Avro and stored tables
    plans/      the warehouse builders, reports and maintenance jobs
    streaming/  Structured Streaming versions of the loaders and refreshes
"""

__version__ = "0.1.0"
