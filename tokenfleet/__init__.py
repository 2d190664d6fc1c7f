"""tokenfleet: Spark jobs that consolidate and audit token records held across a fleet of ledger nodes.

The library reads node database listings, raw token rows, content-store fetch outcomes, the central
records table, checkpoints, sessions and the sync tool's own logs, and turns them into cleaned, merged and
audited tables.  Every job is a DataFrame-to-DataFrame function; the ``plans`` package wires them into
end-to-end runs and ``tokenfleet.jobs`` exposes each one as ``job(spark, data_dir)`` over a folder of tables.
"""

__version__ = "0.1.0"
