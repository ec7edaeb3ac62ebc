"""The analyses: lazy DataFrame functions over a :class:`~apothecary.sources.store.Store`."""
