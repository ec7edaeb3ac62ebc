"""Pharmacy retail analytics on Spark.

Five tables (medicines, batches, members, invoices, invoice_lines) are loaded
into a :class:`~apothecary.sources.store.Store` and every analysis is a lazy
DataFrame function over it, written with Spark built-ins so that Catalyst can
prune, push down and pick join strategies at any scale.
"""

from apothecary.sources.store import Store, load_store, load_table

__all__ = ["Store", "load_store", "load_table"]
