"""Read-only data quality audits that report missing, rejected, mistimed or incorrect data in each layer."""
