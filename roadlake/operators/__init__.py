"""DataFrame operators: journeys, delivery reconciliation, data quality and analytics."""
