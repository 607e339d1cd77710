"""DataFrame -> DataFrame steps of the payment pipeline."""
