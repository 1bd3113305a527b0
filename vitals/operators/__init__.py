"""DataFrame-to-DataFrame operators, all keyed by ``subject_id``."""
