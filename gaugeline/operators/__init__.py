"""DataFrame-to-DataFrame transformations that perform no I/O of their own.

Column arguments default to the names in the readings schema: ``id``, ``seq``, ``arrived_at``, ``ts``, ``vc``.
"""
