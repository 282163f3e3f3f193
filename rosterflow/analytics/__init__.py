"""Reports on membership, providers, deliveries, risk and conditions."""
