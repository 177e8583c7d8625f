"""Column expressions: UTC time, message codecs, exact decimals, tariffs and event ids."""
