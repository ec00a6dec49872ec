"""Column expressions: strict JSON, row images, change envelopes, text and time."""
