"""Column expressions: cleaning, decoding, money math and catalog text."""
