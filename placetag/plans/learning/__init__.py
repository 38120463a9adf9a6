"""Machine learning models that supplement dictionary matching."""
