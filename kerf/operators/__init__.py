"""DataFrame-to-DataFrame operators; each works with ``DataFrame.transform``."""
