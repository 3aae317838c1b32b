"""Sales reports. Each takes the warehouse's layers, stored or derived, and returns a DataFrame."""
