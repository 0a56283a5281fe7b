"""Column expressions over registry fields and the registry code tables."""
