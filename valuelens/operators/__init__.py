"""DataFrame -> DataFrame steps of the customer-value analysis."""
