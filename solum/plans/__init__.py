"""Query plans: one function per query, reading a data folder and returning a DataFrame."""
