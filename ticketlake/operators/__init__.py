"""DataFrame-to-DataFrame operators of the support desk, grouped by domain."""
